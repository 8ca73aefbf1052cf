"""Build the crawl frontier and contact path statistics from the output of ``crawl_sites``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.sites import CONTACT_PATHS
from shopdex.functions import urls
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.ordered import add_row_number_per_group


def plan_fetches(crawled: DataFrame, paths: Sequence[str] = CONTACT_PATHS) -> DataFrame:
    """Return the next unfetched URL of each site without a phone number, queued by host.

    Pages needed by more ``sites`` get an earlier ``host_slot``. Failed fetches are not retried.
    """

    def first_unfetched_index(
        min_index: int, max_index: int, fetched_col: str
    ) -> Column:
        return F.array_min(
            F.array_except(F.sequence(F.lit(min_index), F.lit(max_index)), fetched_col)
        )

    origin = urls.origin("site")
    home_url = F.get(
        F.array("site", origin), first_unfetched_index(0, 1, "walk.home_pages.turn")
    )
    path_no = first_unfetched_index(1, len(paths), "walk.contact_pages.path_no")
    contact_url = F.concat(origin, F.get(F.lit(list(paths)), path_no - 1))
    next_url = F.when(F.col("reached"), contact_url).otherwise(home_url)
    pending_pages = (
        with_columns_evaluated_once(
            crawled.where("phone IS NULL"), page_key=urls.page_key(next_url)
        )
        .where("page_key IS NOT NULL")
        .groupBy("page_key", urls.host("site").alias("host"))
        .agg(F.count("*").alias("sites"))
        .withColumn("urgency", -F.col("sites"))
    )
    return add_row_number_per_group(
        pending_pages, ["host"], ["urgency", "page_key"], "host_slot"
    ).drop("urgency")


def compute_contact_path_stats(
    crawled: DataFrame, paths: Sequence[str] = CONTACT_PATHS
) -> DataFrame:
    """Count, per contact path, the crawls that tried it, got a page, and found the phone there."""
    contact_crawls = crawled.where("reached AND NOT found_at <=> 'home'").select(
        F.col("walk.find.path_no").alias("won_at"),
        F.filter("walk.contact_pages", lambda page: page["ok"])["path_no"].alias(
            "answering"
        ),
    )

    def build_path_stats(path_no: int, path: str) -> Column:
        was_tried = F.isnull("won_at") | (F.col("won_at") >= path_no)
        return F.struct(
            F.lit(path_no).alias("path_no"),
            F.lit(path).alias("contact_path"),
            F.count_if(was_tried).alias("tried"),
            F.count_if(was_tried & F.array_contains("answering", path_no)).alias(
                "answered"
            ),
            F.count_if(F.col("won_at") == path_no).alias("wins"),
        )

    path_stats = F.array(
        *[
            build_path_stats(path_no, path)
            for path_no, path in enumerate(paths, start=1)
        ]
    )
    return (
        contact_crawls.agg(path_stats.alias("paths"))
        .select(F.inline_outer("paths"))
        .withColumn("win_rate", F.try_divide("wins", "tried"))
    )
