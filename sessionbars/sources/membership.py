"""Index membership from stored HTML pages.

Each page holds two HTML tables: current members (a ``Symbol`` column) and
dated changes under a two-level header.  Pages are independent rows, so the
extraction is per-row Spark SQL string work (regular expressions and array
functions) that runs wherever the page row lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE = r"(?is)<table\b.*?</table>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
HEADER_CELL = r"(?is)<th\b([^>]*)>(.*?)</th>"

# Character entities decoded in cell text.
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"))

# Header names of the change table after flattening its two header rows.
CHANGE_DATE = "Effective Date"
ADDED_TICKER = "Added Ticker"
REMOVED_TICKER = "Removed Ticker"
REASON = "Reason"


def clean_cell(c: Column) -> Column:
    """Cell text without markup, footnote marks like ``[12]``, entities or outer white space."""
    out = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    out = F.regexp_replace(out, r"\[[^\]]*\]", "")
    for entity, text in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return F.regexp_replace(out, r"^\s+|\s+$", "")


def _tables(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "fetched_at", F.regexp_extract_all("html", F.lit(TABLE), 0).alias("tables"))


def _rows(table: Column) -> Column:
    return F.regexp_extract_all(table, F.lit(ROW), 1)


def extract_members(pages: DataFrame) -> DataFrame:
    """``(page_id, fetched_at, symbol)`` from the first table's ``Symbol`` column, as written."""
    t = _tables(pages).select("page_id", "fetched_at", _rows(F.element_at("tables", 1)).alias("rows"))
    header_rows = F.filter("rows", lambda r: r.rlike("(?i)<th\\b"))
    header = F.transform(
        F.regexp_extract_all(F.element_at(header_rows, 1), F.lit(CELL), 1), lambda c: clean_cell(c)
    )
    t = t.select(
        "page_id", "fetched_at",
        F.array_position(header, "Symbol").cast("int").alias("sym_idx"),
        F.filter("rows", lambda r: r.rlike("(?i)<td\\b")).alias("body"),
    )
    cells = t.select("page_id", "fetched_at", "sym_idx", F.explode("body").alias("row")).select(
        "page_id", "fetched_at",
        clean_cell(F.try_element_at(F.regexp_extract_all("row", F.lit(CELL), 1), F.col("sym_idx"))).alias("symbol"),
    )
    return cells.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def _span(cell: Column, attr: str) -> Column:
    """``rowspan``/``colspan`` of a header cell, 1 when absent."""
    return F.coalesce(F.regexp_extract(cell, attr + r'="?(\d+)', 1).try_cast("int"), F.lit(1))


def _header_levels(h1: Column) -> Column:
    """Top header row expanded by ``colspan``: ``struct(t, rs)`` per column."""
    cells = F.regexp_extract_all(h1, F.lit(HEADER_CELL), 0)
    span = _span
    return F.flatten(F.transform(cells, lambda c: F.array_repeat(
        F.struct(clean_cell(F.regexp_extract(c, HEADER_CELL, 2)).alias("t"), span(c, "rowspan").alias("rs")),
        span(c, "colspan"),
    )))


def flattened_header(h1: Column, h2: Column) -> Column:
    """Names of a two-row header: levels joined by a space, blank and repeated parts dropped.

    Top cells spanning both rows keep their own text; each other column takes
    the next second-row cell in order.
    """
    top = _header_levels(h1)
    second = F.transform(F.regexp_extract_all(h2, F.lit(CELL), 1), lambda c: clean_cell(c))

    def name(x, i):
        j = F.size(F.filter(F.slice(top, 1, i + 1), lambda y: y["rs"] < 2))
        parts = F.array(x["t"], F.try_element_at(second, j))
        kept = F.filter(parts, lambda s: s.isNotNull() & (s != "") & ~s.startswith("Unnamed:"))
        return F.when(x["rs"] >= 2, x["t"]).otherwise(F.array_join(F.array_distinct(kept), " "))

    return F.transform(top, name)


def _named(cells: Column, names: Column, name: str) -> Column:
    v = F.try_element_at(cells, F.array_position(names, name).cast("int"))
    return F.when(v != "", v)


def extract_member_changes(pages: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Dated additions and removals from the second table, one row per body row.

    ``row_index`` is the 0-based position among body rows; rows whose
    effective date is not an English date (``March 24, 2025``) are dropped
    unless ``keep_undated`` (then ``change_date`` is NULL).
    """
    t = _tables(pages).select("page_id", _rows(F.element_at("tables", 2)).alias("rows"))
    heads = F.filter("rows", lambda r: r.rlike("(?i)<th\\b"))
    t = t.select(
        "page_id",
        flattened_header(F.element_at(heads, 1), F.coalesce(F.element_at(heads, 2), F.lit(""))).alias("names"),
        F.filter("rows", lambda r: r.rlike("(?i)<td\\b")).alias("body"),
    )
    rows = t.select("page_id", "names", F.posexplode("body").alias("row_index", "row")).select(
        "page_id", "names", "row_index",
        F.transform(F.regexp_extract_all("row", F.lit(CELL), 1), lambda c: clean_cell(c)).alias("cells"),
    )
    out = rows.select(
        "page_id",
        F.col("row_index").cast("int").alias("row_index"),
        F.try_to_date(_named(F.col("cells"), F.col("names"), CHANGE_DATE), "MMMM d, yyyy").alias("change_date"),
        _named(F.col("cells"), F.col("names"), ADDED_TICKER).alias("added_ticker"),
        _named(F.col("cells"), F.col("names"), REMOVED_TICKER).alias("removed_ticker"),
        _named(F.col("cells"), F.col("names"), REASON).alias("reason"),
    )
    return out if keep_undated else out.where(F.col("change_date").isNotNull())
