"""Extract the main text from web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import apply_arrow_kernel, sanitize_text
from airtally.llm.text_density import main_text


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add ``text``, the main content of each ``html`` page, and ``n_chars``, its code point count.

    Boilerplate is removed: menus, headers, footers, sidebars, notices, ads, forms, scripts, styles
    and reader comments. Character references are decoded, whitespace within a block is collapsed
    to a single space, and blocks are joined with newlines; ``<br>`` ends a block.

    A null, empty or boilerplate-only page gives an empty string. Markup may be malformed or nested
    to any depth. If sections tie on text density, the first is chosen. Pages are processed
    independently, without a shuffle, so duplicates are kept and empty input gives empty output.
    Other columns pass through; existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html.to_pylist()), pa.string())

    text = apply_arrow_kernel(
        pages_df.sparkSession, extract, sanitize_text("html"), "string"
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
