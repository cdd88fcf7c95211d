"""XML parsers for dump lines and reputation pages, implemented as Arrow UDFs.

Spark's built-in XML functions cannot check well-formedness: ``from_xml`` accepts trailing content after
the element and ``xpath`` fails the whole task. These UDFs only parse the markup; casting and filtering
are done in Spark expressions. Dump lines and pages are validated by the same parser, which also requires
namespace prefixes to be declared.
"""

from collections.abc import Callable, Iterable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyweek.functions.values import ColumnOrName, parse_integer

PAGE_ROW_FIELDS = ("change_text", "rep_time", "rep_text", "link", "load_url")

# CSS classes of the cells in a page row.
_CHANGE_CLASS = "rep-left"
_TIME_CLASS = "rep-time"
_DESCRIPTION_CLASS = "rep-desc"
_LINK_CLASS_PREFIX = "rep-link"
_LOADER_CLASS_PART = "async-load"

# An HTML-encoded plus sign after ampersands have been stripped.
_PLUS_SIGN = "#x2B;"


def parse_xml_attributes(line: ColumnOrName, attribute_names: Iterable[str]) -> Column:
    """Parse the named attributes into a struct of strings; null unless the line is one well-formed element."""
    return _apply_parser_udf(
        line, _parse_root_attributes, _string_struct_type(attribute_names)
    )


def record_attributes(line: ColumnOrName, without: Iterable[str] = ()) -> Column:
    """Parse all attributes not in ``without`` into a map; null unless the line is one well-formed element."""
    excluded_names = frozenset(without)

    def parse_entries(text: str) -> list[tuple[str, str]] | None:
        attributes = _parse_root_attributes(text)
        return (
            None
            if attributes is None
            else [item for item in attributes.items() if item[0] not in excluded_names]
        )

    return _apply_parser_udf(line, parse_entries, pa.map_(pa.string(), pa.string()))


def parse_page_rows(content: ColumnOrName) -> Column:
    """Parse a day or detail page into an array of ``PAGE_ROW_FIELDS`` structs; null if it is malformed.

    Ampersands are stripped first so that HTML entities undefined in XML do not cause parse errors.
    """
    return _apply_parser_udf(
        F.replace(content, F.lit("&")),
        _extract_page_rows,
        pa.list_(_string_struct_type(PAGE_ROW_FIELDS)),
    )


def is_well_formed_page(content: ColumnOrName) -> Column:
    """Check whether ``parse_page_rows`` can parse the page."""
    return _apply_parser_udf(
        F.replace(content, F.lit("&")),
        lambda text: _try_parse_xml(text) is not None,
        pa.bool_(),
    )


def parse_change(change_text: ColumnOrName) -> Column:
    """Parse a page row's reputation change, returning null if it is not an integer."""
    return parse_integer(F.replace(change_text, F.lit(_PLUS_SIGN), F.lit("+")))


def _string_struct_type(names: Iterable[str]) -> pa.StructType:
    return pa.struct([(name, pa.string()) for name in names])


def _apply_parser_udf(
    text: ColumnOrName, parse_fn: Callable[[str], object], result_type: pa.DataType
) -> Column:
    def read_markup(batch: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else parse_fn(value) for value in batch.to_pylist()],
            result_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on the result.
    return F.arrow_udf(read_markup, from_arrow_type(result_type)).asNondeterministic()(
        text
    )


def _try_parse_xml(markup: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(markup)
    except ElementTree.ParseError:
        return None


def _parse_root_attributes(line: str) -> dict[str, str] | None:
    return None if (root := _try_parse_xml(line)) is None else root.attrib


def _extract_page_rows(markup: str) -> list[tuple] | None:
    return (
        None
        if (page := _try_parse_xml(markup)) is None
        else [_extract_row_fields(row) for row in page.iterfind("*/*/*")]
    )


def _extract_row_fields(row: ElementTree.Element) -> tuple:
    """Extract the ``PAGE_ROW_FIELDS`` values from a row. If several cells or children match, use the last."""
    placeholder = ElementTree.Element("absent")

    def get_last(elements) -> ElementTree.Element:
        return elements[-1] if len(elements) else placeholder

    cells_by_class = {cell.get("class"): cell for cell in row}
    link_cells = [
        cell for cell in row if cell.get("class", "").startswith(_LINK_CLASS_PREFIX)
    ]
    loader_cells = [
        cell for cell in link_cells if _LOADER_CLASS_PART in cell.get("class")
    ]
    return (
        get_last(cells_by_class.get(_CHANGE_CLASS, placeholder)).text,
        cells_by_class.get(_TIME_CLASS, placeholder).get("title"),
        cells_by_class.get(_DESCRIPTION_CLASS, placeholder).text,
        get_last(get_last(link_cells)).get("href"),
        get_last(loader_cells).get("data-load-url"),
    )
