"""Parse reputation events from the JSON lines of later exports."""

from datetime import date

from pyspark.sql import DataFrame

from tallyweek.functions.json_text import json_string, parse_json_object
from tallyweek.functions.values import parse_integer
from tallyweek.operators.facts import event_facts
from tallyweek.operators.frames import with_optimizer_barrier
from tallyweek.site import FIRST_WEEK_START

# UserId and Text must have the correct JSON type. The other fields are read as strings and cast individually.
EVENT_JSON_SCHEMA = "UserId bigint, Text variant, Time string, Delta string, PostTypeId string, PostId string"

IS_EVENT = "user_id IS NOT NULL AND rep_text IS NOT NULL"


def parse_export_lines(
    lines: DataFrame, first_week_start: date = FIRST_WEEK_START
) -> DataFrame:
    """Add the typed event columns to every line. Filter on ``IS_EVENT`` to keep only valid events."""
    parsed = with_optimizer_barrier(
        lines.withColumn("json", parse_json_object("line_text", EVENT_JSON_SCHEMA)),
        "json",
    )
    events = parsed.withColumns(
        {
            "user_id": parsed["json.UserId"],
            "rep_time": parsed["json.Time"],
            "rep_text": json_string("json.Text"),
            "rep_delta": parse_integer("json.Delta"),
            "post_type_id": parse_integer("json.PostTypeId"),
            "post_id": parse_integer("json.PostId"),
        }
    )
    return event_facts(events.drop("json"), first_week_start)


def exported_events(
    lines: DataFrame, first_week_start: date = FIRST_WEEK_START
) -> DataFrame:
    """Return typed events for lines that are a single JSON object with an integer UserId and a string Text."""
    return (
        parse_export_lines(lines, first_week_start).filter(IS_EVENT).drop("line_text")
    )
