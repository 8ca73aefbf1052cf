"""Learn the boundary between street and city from curated addresses.

Every gap between two words is a candidate split point. The model is a naive Bayes-style table of
log odds for the features of a gap: the two adjacent words, their suffixes, the word count on each
side, and the remaining text, which also makes it a city gazetteer. Training is an aggregation and
inference is a join, so the model can scale with the data.

Addresses are assigned to folds by token hash, and each line is split using only out-of-fold counts.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName, addresses
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.text import SPACE, first_match
from shopdex.harvest.frames import ELEMENT_KEY, clean_elements
from shopdex.listings.cleaning import clean_listing
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize

NUM_FOLDS = 10

SPLIT_BY = BY_PATTERN, BY_MODEL = "pattern", "model"

# SQL predicate for each count in the accuracy report.
ACCURACY_CONDITIONS = {
    "labelled": "is_right IS NOT NULL",
    "model": "is_right",
    "model_without_commas": "is_right_without_commas",
    "pattern": "pattern_is_right",
    "pattern_without_commas": "pattern_is_right_without_commas",
    "rejected": "is_right IS NOT NULL AND is_rejected",
    "model_on_rejected": "is_right AND is_rejected",
}

_WORD, _BETWEEN = f"[^{SPACE},]++", f"[{SPACE},]"
# Approximate fraction of gaps that are split points. Unseen features fall back to this prior.
_SPLIT_PRIOR = 1 / 3
# Log odds added by a comma. It cannot be learned, as curated rows store street and city separately.
_COMMA_WEIGHT = 12.0
# Street and city word counts are capped at this value when used as features.
_WORD_COUNT_CAP = 8
_ACCENTED_CHARS = [
    chr(code) for code in range(0xC0, 0x180) if unicodedata.decomposition(chr(code))
]
_ACCENT_TRANSLATION = "".join(_ACCENTED_CHARS), "".join(
    unicodedata.normalize("NFKD", c)[0] for c in _ACCENTED_CHARS
)


def build_address_labels(curated: DataFrame) -> DataFrame:
    """Return the lowercased ``words`` and split index ``cut`` of each distinct curated address."""
    cleaned = clean_listing(curated, ["street", "city"])
    street, city = (_words(F.lower(part)) for part in ("street", "city"))
    valid = cleaned.where((F.array_size(street) > 0) & (F.array_size(city) > 0))
    labels = valid.select(
        F.concat(street, city).alias("words"), F.size(street).alias("cut")
    )
    return labels.distinct()


def train(labels: DataFrame) -> DataFrame:
    """Return the ``weights`` of each gap ``feature``: one per fold, with that fold held out."""
    gaps = _build_gap_features(labels.withColumnRenamed("cut", "true_cut"), "true_cut")
    is_split = F.col("cut") == F.col("true_cut")

    def compute_weight(fold: int) -> Column:
        is_training = F.col("fold") != fold
        positives = F.count_if(is_training & is_split)
        negatives = F.count_if(is_training & ~is_split)
        log_odds = F.log1p(positives / _SPLIT_PRIOR) - F.log1p(
            negatives / (1 - _SPLIT_PRIOR)
        )
        # Use decimals so that sums do not depend on the order of addition.
        return log_odds.cast("decimal(8, 4)")

    return gaps.groupBy("feature").agg(
        F.array(*map(compute_weight, range(NUM_FOLDS))).alias("weights")
    )


def find_candidate_address_lines(
    elements: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the distinct elements whose ``line`` starts with a digit and contains the state."""
    lines = clean_elements(elements.where(F.col("line").contains(state))).select(
        *ELEMENT_KEY, "line"
    )
    return lines.where(F.col("line").rlike("^[0-9]")).distinct()


def split_address_lines(
    lines: DataFrame, model: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Split each distinct ``line`` into ``street``, ``city`` and ``zip``.

    Only lines with at least two words before the last occurrence of the state are returned. The
    output also includes those ``words``, the split index ``cut``, and ``cut_without_commas``, the
    index predicted when commas are ignored.
    """
    tokenized = with_columns_evaluated_once(
        lines.select("line").distinct(), every=_words("line")
    )
    state_index = (F.size("every") - F.array_position(F.reverse("every"), state)).cast(
        "int"
    )
    parsed = materialize(
        tokenized.where(F.array_contains("every", state) & (state_index >= 2)).select(
            F.unhex(F.md5("line")).alias("digest"),
            "line",
            F.slice("every", 1, state_index).alias("words"),
            F.regexp_extract_all("line", F.lit(f"{_WORD}{_BETWEEN}*+"), 0).alias(
                "pieces"
            ),
            first_match(F.get("every", state_index + 1), "^([0-9]{5})").alias("zip"),
        )
    )
    weighted_features = skew_aware_join(
        _build_gap_features(parsed, "digest"), model, ["feature"]
    )
    gap_scores = weighted_features.groupBy("digest", "cut", "has_comma").agg(
        F.zeroifnull(F.sum(F.get("weights", "fold"))).alias("odds")
    )
    score_with_comma = F.col("odds") + F.when(
        F.col("has_comma"), _COMMA_WEIGHT
    ).otherwise(0)
    best_splits = gap_scores.groupBy("digest").agg(
        F.max(F.struct(score_with_comma, "cut"))["cut"].alias("cut"),
        F.max(F.struct("odds", "cut"))["cut"].alias("cut_without_commas"),
    )

    def slice_original_text(start: Column, end: Column) -> Column:
        prefix = F.array_join(F.slice("pieces", start + 1, end - start - 1), "")
        return F.concat(prefix, F.get("words", end - 1))

    split_index = F.col("cut")
    parts = {
        "street": slice_original_text(F.lit(0), split_index),
        "city": slice_original_text(split_index, F.size("words")),
    }
    return (
        parsed.join(best_splits, "digest").withColumns(parts).drop("digest", "pieces")
    )


def with_address_parts(
    df: DataFrame, model: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Replace ``address`` with its parts and the ``split_by`` method, all null if parsing fails.

    The fixed pattern is tried first. Rejected addresses starting with a digit go to the model.
    """
    parsed = materialize(df.withColumns(addresses.parse_address("address", state)))
    needs_model = F.isnull("state") & F.col("address").rlike("^[0-9]")
    with_line = parsed.withColumn("line", F.when(needs_model, F.col("address")))
    parts = ("street", "city", "zip")
    predictions = split_address_lines(with_line.dropna(subset="line"), model, state)
    joined = skew_aware_join(
        with_line,
        predictions.select("line", F.struct(*parts).alias("learned")),
        ["line"],
    )
    split_method = F.when(F.isnotnull("state"), BY_PATTERN).when(
        F.isnotnull("learned"), BY_MODEL
    )
    output_columns = {part: F.coalesce(part, f"learned.{part}") for part in parts}
    output_columns |= {
        "state": F.when(split_method.isNotNull(), state),
        "split_by": split_method,
    }
    return joined.withColumns(output_columns).drop("address", "line", "learned")


def with_accuracy_flags(
    predictions: DataFrame, labels: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Add the flags used by ``ACCURACY_CONDITIONS`` to the output of ``split_address_lines``."""
    true_splits = labels.groupBy("words").agg(F.collect_set("cut").alias("true_cuts"))
    joined = skew_aware_join(
        predictions.withColumn("words", F.transform("words", F.lower)),
        true_splits,
        ["words"],
    )

    def is_pattern_correct(line: Column) -> Column:
        parts = addresses.parse_address(line, state)
        street, city = (_words(F.lower(parts[name])) for name in ("street", "city"))
        words_match = F.concat(street, city) == F.col("words")
        return words_match & F.array_contains("true_cuts", F.array_size(street))

    line = F.col("line")
    flags = {
        "is_right": F.array_contains("true_cuts", F.col("cut")),
        "is_right_without_commas": F.array_contains(
            "true_cuts", F.col("cut_without_commas")
        ),
        "pattern_is_right": is_pattern_correct(line),
        "pattern_is_right_without_commas": is_pattern_correct(
            F.translate(line, ",", " ")
        ),
        "is_rejected": addresses.parse_address(line, state)["state"].isNull(),
    }
    return joined.withColumns(flags).select("line", "street", "city", "zip", *flags)


def compute_accuracies(counts: dict[str, int]) -> dict[str, float | None]:
    """Compute the fractions of correctly split lines from the ``ACCURACY_CONDITIONS`` counts."""
    totals = dict.fromkeys(
        ACCURACY_CONDITIONS.keys() - {"labelled", "rejected"}, counts["labelled"]
    )
    totals["model_on_rejected"] = counts["rejected"]
    return {
        name: counts[name] / total if total else None
        for name, total in sorted(totals.items())
    }


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _build_gap_features(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per ``feature`` of each gap in ``words``; ``cut`` counts preceding words."""

    def normalize_token(word: Column) -> Column:
        return F.regexp_replace(
            F.translate(F.lower(word), *_ACCENT_TRANSLATION), "[0-9]+", "0"
        )

    def build_gap(index: Column) -> Column:
        # Skip the first word: it is the house number and must not be confused with a suite number.
        before = F.when(index > 1, F.get("tokens", index - 1))
        after = F.get("tokens", index)
        word_counts = (
            F.least(count, F.lit(_WORD_COUNT_CAP))
            for count in (index, F.size("tokens") - index)
        )
        suffixes = (F.right(word, F.lit(3)) for word in (before, after))
        values = [
            before,
            after,
            *suffixes,
            *word_counts,
            F.slice("tokens", index + 1, _WORD_COUNT_CAP),
        ]
        features = F.array(
            *[
                F.xxhash64(F.lit(feature_type), value)
                for feature_type, value in enumerate(values)
            ]
        )
        raw_text_col = "pieces" if "pieces" in df.columns else "words"
        has_comma = F.get(raw_text_col, index - 1).contains(",")
        return F.struct(
            index.alias("cut"), has_comma.alias("has_comma"), features.alias("features")
        )

    fold = F.pmod(F.hash("tokens"), F.lit(NUM_FOLDS)).alias("fold")
    gaps = F.transform(F.sequence(F.lit(1), F.size("tokens") - 1), build_gap)
    return (
        with_columns_evaluated_once(df, tokens=F.transform("words", normalize_token))
        .select(passthrough_col, fold, gaps.alias("gaps"))
        .select(passthrough_col, "fold", F.inline_outer("gaps"))
        .select(
            passthrough_col,
            "fold",
            "cut",
            "has_comma",
            F.explode("features").alias("feature"),
        )
    )
