"""Page URL parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PAGE_PATTERN = r"/product/([0-9]{1,9})\z"


def page_path(url: Column | str = "page_url") -> Column:
    """Strip the query string and fragment from the URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def path_template(path: Column | str) -> Column:
    """Replace each number in the path with 0 so that numbered pages share one template."""
    return F.regexp_replace(path, "[0-9]+", "0")


def page_number(
    url: Column | str = "page_url", pattern: str = PRODUCT_PAGE_PATTERN
) -> Column:
    """Return the number that ``pattern`` captures from the URL path, or null if there is no match."""
    return F.regexp_extract(page_path(url), pattern, 1).try_cast("bigint")
