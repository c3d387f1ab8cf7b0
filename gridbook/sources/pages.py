"""Extract download links from fetched web pages."""

from pyspark.sql import DataFrame

from gridbook.errors import raise_on_violations
from gridbook.functions.sql import literal

DEFAULT_LINK_PATTERN = r'href="([^"]+)"'


def extract_first_links(
    pages: DataFrame, pattern: str = DEFAULT_LINK_PATTERN, strict: bool = False
) -> DataFrame:
    """For each ``page_id``, return capture group 1 of the first ``pattern`` match in its ``html``, verbatim.

    With ``strict``, a page without a match raises an error, so that changes to the portal are detected.
    """
    links = pages.selectExpr(
        "page_id", f"nullif(regexp_extract(html, {literal(pattern)}, 1), '') AS link"
    )
    if strict:
        raise_on_violations(
            links.where("link IS NULL").select("page_id"),
            f"pages without a match of {pattern}",
        )
    return links.selectExpr("*", "link IS NOT NULL AS found")
