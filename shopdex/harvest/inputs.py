"""Readers for the landing tables used by the harvests."""

from pyspark.sql import DataFrame

from shopdex.operators.ordered import position_chunk
from shopdex.sources.tables import Tables

FINDER_TABLES = ("finder_captures", "finder_elements", "host_rules")


def finder_elements(tables: Tables) -> DataFrame:
    return tables.spread("finder_elements", "capture_id", position_chunk("pos"))


def detail_panels(tables: Tables) -> DataFrame:
    return tables.spread("detail_panels", "capture_id", "marker_pos", "panel_no")
