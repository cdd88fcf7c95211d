"""Schema mappings from the attributes of dump records and exported events to typed columns."""

from typing import NamedTuple

from pyspark.sql import Column

from tallyweek.functions.values import parse_integer


class Field(NamedTuple):
    """A source attribute with the name and Spark type of its target column."""

    attribute: str
    column: str
    type: str


# Field mappings per source table. The first field of a dump table is its id.
LAYOUTS = {
    "Users": (
        Field("Id", "user_id", "bigint"),
        Field("Reputation", "reputation", "bigint"),
        Field("CreationDate", "creation_date", "string"),
        Field("LastAccessDate", "last_access_date", "string"),
        Field("DisplayName", "display_name", "string"),
        Field("Location", "user_location", "string"),
    ),
    "Posts": (
        Field("Id", "post_id", "bigint"),
        Field("PostTypeId", "post_type_id", "bigint"),
        Field("ParentId", "parent_id", "bigint"),
        Field("AcceptedAnswerId", "accepted_answer_id", "bigint"),
        Field("OwnerUserId", "owner_user_id", "bigint"),
        Field("Score", "score", "bigint"),
        Field("ViewCount", "view_count", "bigint"),
        Field("CreationDate", "creation_date", "string"),
        Field("Title", "title", "string"),
        Field("Tags", "tags", "string"),
    ),
    "PostHistory": (
        Field("Id", "history_id", "bigint"),
        Field("PostHistoryTypeId", "history_type_id", "bigint"),
        Field("PostId", "post_id", "bigint"),
        Field("CreationDate", "creation_date", "string"),
        Field("UserId", "user_id", "bigint"),
        Field("Comment", "edit_comment", "string"),
    ),
    "Votes": (
        Field("Id", "vote_id", "bigint"),
        Field("PostId", "post_id", "bigint"),
        Field("VoteTypeId", "vote_type_id", "bigint"),
        Field("UserId", "user_id", "bigint"),
        Field("BountyAmount", "bounty_amount", "bigint"),
        Field("CreationDate", "creation_date", "string"),
    ),
    "Reps": (
        Field("UserId", "user_id", "bigint"),
        Field("Time", "rep_time", "string"),
        Field("Text", "rep_text", "string"),
        Field("Delta", "rep_delta", "bigint"),
        Field("PostTypeId", "post_type_id", "bigint"),
        Field("PostId", "post_id", "bigint"),
    ),
}

# Every dump table, mapped to the large text attributes that are dropped during conversion.
LARGE_TEXT_ATTRIBUTES = {
    "Users": ("AboutMe",),
    "Posts": ("Body",),
    "PostHistory": ("Text",),
    "Votes": (),
}


def cast_field(field: Field, raw_value: Column) -> Column:
    """Cast a raw attribute value to the field's typed column. Invalid values become null."""
    return (parse_integer(raw_value) if field.type == "bigint" else raw_value).alias(
        field.column
    )
