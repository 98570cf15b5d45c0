"""Finding trip files on stored web pages.

Links are read with regular expressions, not an HTML parser, so the whole job
stays in Spark's built-in string functions:

* comments and elements whose content is no markup (scripts, styles, titles,
  text areas) are removed first, whichever opens first; an unterminated one runs
  to the end of the page;
* a link is the ``href`` of an ``<a>`` tag, tag and attribute in any case, the
  value in double, single or no quotes;
* the entities ``&lt; &gt; &quot; &#39;`` and then ``&amp;`` are decoded.

Attributes before ``href`` are passed over whole, so their values may hold ``>``
or the text ``href=``.  Known limit: an ``<a>`` tag written inside an attribute
value of another element counts as a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import file_format, route_table

NOT_MARKUP = r"(?is)<!--(?:-?>|.*?(?:-->|\z))|<(script|style|title|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\z)"
ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)"""
OTHER_ATTRIBUTE = rf"[\s/]*+(?!href[\s/>=])[^\s/>=]++(?:\s*+=\s*+{ATTRIBUTE_VALUE})?+"
HREF = rf"(?i)<a(?=[\s/>])(?:{OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+({ATTRIBUTE_VALUE})"

# HTML entities decoded in link values, &amp; last so '&amp;lt;' stays '&lt;'.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _decode(v):
    for entity, char in ENTITIES:
        v = F.replace(v, F.lit(entity), F.lit(char))
    return v


def page_links(html):
    """All ``<a href>`` values of a page, in document order, duplicates kept."""
    visible = F.regexp_replace(html, NOT_MARKUP, "")
    raw = F.regexp_extract_all(visible, F.lit(HREF), 1)
    return F.transform(raw, lambda x: _decode(_unquote(x)))


def _unquote(x):
    """Strip one pair of matching quotes around an attribute value."""
    quoted = ((x.startswith('"') & x.endswith('"')) | (x.startswith("'") & x.endswith("'"))) & (F.length(x) >= 2)
    return F.when(quoted, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)


def is_trip_link(href, year: str = "2024", marker: str = "tripdata", scheme: str = "http"):
    """Keep links that contain the year and marker and start with the scheme
    (case-sensitive, so ``HTTPS://`` is not kept)."""
    return href.contains(year) & href.contains(marker) & href.startswith(scheme)


def discover_trip_links(pages: DataFrame, year: str = "2024", marker: str = "tripdata", scheme: str = "http"):
    """Manifest ``(page_id, link_pos, url, table_name, file_format)`` of kept links.

    ``link_pos`` is the 1-based order of the kept link within its page; the url
    loses trailing spaces; the raw table and format come from the file name.
    """
    kept = F.filter(page_links(F.col("html")), lambda h: is_trip_link(h, year, marker, scheme))
    exploded = pages.where(F.col("html").isNotNull()).select(
        F.col("page_id").cast("long"), F.posexplode(kept).alias("_pos", "_href")
    )
    url = F.rtrim(F.col("_href"))
    return exploded.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("link_pos"),
        url.alias("url"),
        route_table(url).alias("table_name"),
        file_format(url).alias("file_format"),
    )


def first_links(manifest: DataFrame, n: int = 1) -> DataFrame:
    """The first n links in page order (a distributed top-k)."""
    return manifest.orderBy("page_id", "link_pos").limit(n)


def manifest_coverage(manifest: DataFrame) -> DataFrame:
    """Files offered per raw table and format, with link and page counts."""
    return manifest.groupBy(
        "table_name", "file_format", F.substring_index(F.col("url"), "/", -1).alias("file_name")
    ).agg(F.count(F.lit(1)).alias("links"), F.count_distinct("page_id").alias("pages"))
