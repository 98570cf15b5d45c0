"""Finding trip file links in stored pages."""

from __future__ import annotations

import pytest

from faregrid.sources.pages import discover_trip_links, first_links, manifest_coverage

# A made-up page for the test, with links in every form the finder must handle.
PAGE = """<html><head><script>var s = '<a href="https://example.com/yellow_tripdata_2024-05.parquet">';</script>
<style>a[href="https://example.com/green_tripdata_2024-06.parquet"] {}</style></head><body>
<a href="https://example.com/green_tripdata_2024-01.parquet ">one</a>
<A HREF='https://example.com/yellow_tripdata_2024-02.csv.gz'>two</A>
<a class="x" href=https://example.com/2024/fhv_tripdata_2023-12.zip>three</a>
<a href="https://example.com/green_tripdata_2023-01.parquet">old</a>
<a href="/green_tripdata_2024-01.parquet">relative</a>
<a href="HTTPS://example.com/green_tripdata_2024-03.parquet">upper</a>
<!-- <a href="https://example.com/green_tripdata_2024-04.parquet">hidden</a> -->
<a data-href="https://example.com/yellow_tripdata_2024-07.parquet" href="#top">top</a>
<a href="https://example.com/fhvhv_tripdata_2024-08.parquet?x=1&amp;y=2">amp</a>
<a href="https://example.com/green_tripdata_2024-01.parquet ">again</a>
<a href="mailto:data@example.com">mail</a>
</body></html>"""


def test_links_in_page_order_with_routes_and_formats(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "v", None)], "page_id long, url string, html string")
    rows = [tuple(r) for r in discover_trip_links(pages).collect()]
    assert rows == [
        (1, 1, "https://example.com/green_tripdata_2024-01.parquet", "raw_green_tripdata", "parquet"),
        (1, 2, "https://example.com/yellow_tripdata_2024-02.csv.gz", "raw_yellow_tripdata", "csv_gzip"),
        (1, 3, "https://example.com/2024/fhv_tripdata_2023-12.zip", "raw_fhv_tripdata", "csv"),
        (1, 4, "https://example.com/fhvhv_tripdata_2024-08.parquet?x=1&y=2", "raw_fhvhv_tripdata", "csv"),
        (1, 5, "https://example.com/green_tripdata_2024-01.parquet", "raw_green_tripdata", "parquet"),
    ]
    assert [tuple(r)[:2] for r in first_links(discover_trip_links(pages), 2).collect()] == [(1, 1), (1, 2)]
    cov = {r.file_name: (r.links, r.pages) for r in manifest_coverage(discover_trip_links(pages)).collect()}
    assert cov["green_tripdata_2024-01.parquet"] == (2, 1)


def test_no_links_gives_an_empty_manifest(spark):
    pages = spark.createDataFrame([(1, "u", "<p>nothing</p>")], "page_id long, url string, html string")
    assert first_links(discover_trip_links(pages), 1).count() == 0


@pytest.mark.parametrize(
    "html",
    [
        "<script>var open = '<!--';</script>{link}",
        "<!-- <script> -->{link}",
        "<title>see <a href='http://x/2024/no_tripdata.csv'></title>{link}",
        "<a title=\"a > b\" href='http://x/2024/yes_tripdata.csv'>",
        "<a class=\"x\"href='http://x/2024/yes_tripdata.csv'>",
        "<a title=\" href=http://x/2024/no_tripdata.csv \" href=http://x/2024/yes_tripdata.csv>",
        "<a download data-href=http://x/2024/no_tripdata.csv href = 'http://x/2024/yes_tripdata.csv'>",
        "{link}<a name='http://x/2024/no_tripdata.csv'><abbr href='http://x/2024/no_tripdata.csv'>",
    ],
)
def test_markup_around_a_link(spark, html):
    page = html.replace("{link}", "<a href='http://x/2024/yes_tripdata.csv'>")
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert [r.url for r in discover_trip_links(pages).collect()] == ["http://x/2024/yes_tripdata.csv"]
