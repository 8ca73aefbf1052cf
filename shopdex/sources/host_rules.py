"""Rule lists that jobs use to exclude or classify hosts."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.functions.text import contains_any

MAX_RULES = 10_000
SEARCH_BAN = "search_ban"


class HostRule(NamedTuple):
    rule_id: int
    list_name: str
    fragment: str
    platform: str | None = None


class HostRules:
    """Manually maintained lists of host fragments, in ascending ``rule_id`` order.

    Rules are configuration and do not grow with the data, so they are inlined in the query plan
    as literal predicates. Only the search ban list tends to grow. Once it is too large to inline,
    it stays in the ``long_bans`` DataFrame, and website selection gives the same results.
    """

    def __init__(self, rules: Iterable[HostRule], long_bans: DataFrame | None = None):
        self._rules = sorted(rules, key=lambda rule: rule.rule_id)
        self.long_bans = long_bans

    @classmethod
    def from_table(cls, df: DataFrame) -> "HostRules":
        rules = df.select(*HostRule._fields)
        is_ban = F.col("list_name") == SEARCH_BAN
        for inline_rules, long_bans in (
            (rules, None),
            (rules.where(~is_ban), rules.where(is_ban)),
        ):
            rows = inline_rules.take(MAX_RULES + 1)
            if len(rows) <= MAX_RULES:
                return cls((HostRule(*row) for row in rows), long_bans)
        raise ValueError(
            f"at most {MAX_RULES} rules fit in a plan; see search.screening"
        )

    def of(self, *list_names: str) -> list[HostRule]:
        if SEARCH_BAN in list_names and self.long_bans is not None:
            raise ValueError(
                f"this job takes at most {MAX_RULES} rules, {SEARCH_BAN} included"
            )
        return [rule for rule in self._rules if rule.list_name in list_names]

    def fragments(self, *list_names: str) -> list[str]:
        return list(dict.fromkeys(rule.fragment for rule in self.of(*list_names)))

    def match(self, text: ColumnOrName, *list_names: str) -> Column:
        """Return whether the text contains a fragment from any of the given lists."""
        return contains_any(text, self.fragments(*list_names))

    def match_any(self, text: ColumnOrName) -> Column:
        return self.match(text, SEARCH_BAN, *{rule.list_name for rule in self._rules})
