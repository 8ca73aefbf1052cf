"""Tests for website selection that skips other shops' domains. All test data is fictional."""

from shopdex.plans.search import unclaimed_websites
from tests.support import (
    assert_matches_job_sql,
    day,
    numbered,
    collect_tuples,
    write_tables,
)


def test_prefers_own_domain_and_excludes_domains_of_other_shops(spark, tmp_path):
    hosts_by_shop = {
        "Fern": ["moss.example", "news.example", "shop.fern.example"],
        "Reed": ["www.moss.example", "guide.example", "peatmoss.example"],
        "Sedge": ["guide.example", "fern.example", "moss.example"],
    }
    hits = [
        {
            "search_id": search_id,
            "query_text": f"{name} Dell NJ dispensary",
            "searched_at": day(1),
        }
        | {"layout": "new", "pos": pos, "href": f"https://{host}"}
        for search_id, (name, hosts) in enumerate(hosts_by_shop.items())
        for pos, host in enumerate(hosts, start=1)
    ]
    shops = [
        *((name, "Dell", None) for name in (*hosts_by_shop, "Rush")),
        ("Fern", "Dell", "own.example"),
    ]
    curated = [
        ("FERN ", "www.fern.example/a"),
        ("Moss", "moss.example"),
        (None, "fern.example"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=numbered("listing_id", "name city website", shops),
        curated_listings=numbered("curated_id", "name website", curated * 2),
        search_hits=hits,
        host_rules=numbered(
            "rule_id", "list_name fragment", [("search_ban", "guide.")]
        ),
    )
    result_df = unclaimed_websites(spark, data_dir)
    assert sorted(collect_tuples(result_df)) == [
        (0, "https://shop.fern.example", "own", "https://moss.example", 1),
        (1, "https://peatmoss.example", "free", "https://www.moss.example", 1),
        (2, None, None, "https://fern.example", 2),
    ]
    assert_matches_job_sql(result_df, data_dir, "unclaimed_websites")
