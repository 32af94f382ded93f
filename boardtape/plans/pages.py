"""Entry points for monitoring web pages for notice changes."""

from pyspark.sql import DataFrame, SparkSession

from boardtape.jobs import pages as jobs
from boardtape.operators.layout import repartition_if_small
from boardtape.operators.pages import extract_page_value
from boardtape.sources.warehouse import Warehouse, read_table
from boardtape.tables import PAGES


def check_watched_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store an alert for each capture of a watched page that lacks the expected notice."""
    return jobs.check_watched_pages(Warehouse.for_run(spark, source, target))


def extract_page_element(
    spark: SparkSession, folder: str, css_class: str = "ad"
) -> DataFrame:
    """Extract the text of the first ``css_class`` element on each page, for testing a new page monitor."""
    pages = repartition_if_small(read_table(spark, folder, PAGES), "page_id")
    return extract_page_value(pages, "element_text", css_class=css_class)
