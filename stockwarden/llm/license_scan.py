"""Licence detection using the Dice coefficient over word bigrams.

Texts and templates are both normalised to lower-case alphanumeric tokens. A notice is usually a
small part of its document, so each template is matched against the best-scoring passage, with any
start and end position. For sets of sizes a and b, the Dice coefficient is bounded above by
2 min(a, b) / (a + b). This bound prunes templates that share too few bigrams with a text, and
passages that are too large for a template. All matching is done within each document's row.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    expr,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stockwarden.llm.documents import (
    select_with_barrier,
    nested_literal,
    doc_id,
    bind_once,
    text_or_empty,
)
from stockwarden.llm.license_templates import LicenseTemplate, builtin_templates

MIN_DICE = 0.8

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_PASSAGE_SCHEMA = "struct<weakness double, last int, opening long, dice double>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect the licences declared in each document.

    Returns one row per input row: `doc_id`, the top match's `license_id` and `dice`, and all
    `matches`, best first. Each match includes `first_word` and `last_word`, the zero-based
    positions of its passage in the normalised words.

    Matches are ranked by shared bigram count times Dice coefficient, with ties broken by earliest
    passage, then licence id. A match suppresses any lower-ranked match it overlaps, and each
    template is reported at most once. Texts without a match, including null and empty texts, get
    nulls and an empty `matches` array. Ids are passed through. Empty input gives an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least Dice coefficient must lie in (0, 1].")
    active_templates = builtin_templates() if templates is None else templates
    prepared = [
        row.asDict() for row in _prepare_templates(docs.sparkSession, active_templates)
    ]
    known_bigrams = {
        bigram for entry in prepared for bigram in entry["bigrams"] + entry["required"]
    }
    is_known = f"bigram IN ({', '.join(f'{bigram}L' for bigram in sorted(known_bigrams)) or 'NULL'})"
    templates_col = nested_literal(
        prepared,
        "array<struct<license_id string, bigrams array<long>, required array<long>>>",
    )

    df = select_with_barrier(
        docs, doc_id=doc_id(), bigrams=_hash_bigrams(_normalise_text(text_or_empty()))
    )
    hits = expr(f"array_distinct(filter(bigrams, bigram -> {is_known}))")
    df = select_with_barrier(df, "*", hits=hits)
    matches = when(F.size("hits") > 0, _match_templates(templates_col, min_dice))
    df = select_with_barrier(df, "doc_id", matches=coalesce(matches, array()))
    top_match = get("matches", 0)
    return df.select(
        "doc_id",
        top_match["license_id"].alias("license_id"),
        top_match["dice"].alias("dice"),
        "matches",
    )


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _hash_bigrams(text: Column) -> Column:
    """Return the hash of each word bigram, in text order."""

    def hash_token_pairs(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return transform(next_tokens, lambda token, pos: xxhash64(tokens[pos], token))

    return bind_once(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), hash_token_pairs)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Convert templates to bigram sets using the same expressions as for documents."""
    schema = "array<struct<license_id string, text string, required string>>"
    templates_df = spark.range(1).select(
        inline(nested_literal(list(map(asdict, templates)), schema))
    )
    return templates_df.select(
        "license_id",
        array_distinct(_hash_bigrams(_normalise_text(col("text")))).alias("bigrams"),
        _hash_bigrams(_normalise_text(col("required"))).alias("required"),
    ).collect()


def _match_templates(templates: Column, min_dice: float) -> Column:
    """Return each template's best match, excluding those that overlap a higher-ranked match."""

    def suppress_overlaps(ranked: Column) -> Column:
        def is_suppressed(match: Column, rank: Column) -> Column:
            return exists(
                F.slice(ranked, 1, rank), lambda better: _matches_overlap(match, better)
            )

        return F.filter(ranked, lambda match, rank: ~is_suppressed(match, rank))

    def is_candidate(template: Column) -> Column:
        has_required = forall(
            template["required"], lambda bigram: array_contains("hits", bigram)
        )
        n_shared = F.size(array_intersect(template["bigrams"], "hits"))
        return has_required & (
            bind_once(n_shared, lambda n: _dice_coefficient(n, n, template)) >= min_dice
        )

    candidates = F.filter(templates, is_candidate)
    best_matches = transform(
        candidates, lambda template: _find_best_match(template, min_dice)
    )
    non_overlapping = bind_once(
        sort_array(array_compact(best_matches)), suppress_overlaps
    )
    return transform(non_overlapping, lambda match: match.dropFields("weakness"))


def _dice_coefficient(
    n_shared: Column, passage_size: Column, template: Column
) -> Column:
    return try_divide(2 * n_shared, passage_size + F.size(template["bigrams"]))


def _find_best_match(template: Column, min_dice: float) -> Column:
    """Find the best-scoring passage that meets `min_dice`, in a single pass over the text.

    Extending a passage with an adjacent template bigram never lowers its score, so passages are
    only scored where a run of template bigrams ends. The accumulator tracks the distinct bigrams
    seen so far, most recent first, up to the size bound. The bigram set of every passage ending at
    the current position is a prefix of that list.
    """
    bigrams = col("bigrams")
    template_bigrams = template["bigrams"]
    max_size = least(
        ceil(F.size(template_bigrams) * (2 / min_dice - 1)), F.size(bigrams)
    ).cast("int")

    def make_state(n_read: Column, recent: Column, best: Column) -> Column:
        return struct(n_read.alias("read"), recent.alias("recent"), best.alias("best"))

    def update_state(acc: Column, end_pos: Column) -> Column:
        def score_window(recent: Column) -> Column:
            candidate = _find_best_match_ending_at(recent, end_pos, template, min_dice)
            return make_state(end_pos + 1, recent, least(acc["best"], candidate))

        new_bigrams = reverse(
            F.slice(bigrams, acc["read"] + 1, end_pos + 1 - acc["read"])
        )
        distinct_bigrams = array_distinct(concat(new_bigrams, acc["recent"]))
        return bind_once(F.slice(distinct_bigrams, 1, max_size), score_window)

    def scan_passages(in_template: Column) -> Column:
        def is_unmatched(pos: Column) -> Column:
            return ~get(in_template, pos).eqNullSafe(True)

        def is_candidate_end(pos: Column) -> Column:
            is_required = array_contains(template["required"], bigrams[pos])
            return when(in_template[pos], is_unmatched(pos + 1)).otherwise(is_required)

        def find_last_position(
            max_pos: Column, predicate: Callable[[Column], Column]
        ) -> Column:
            return array_max(F.filter(sequence(lit(0), max_pos), predicate))

        def build_match(final_state: Column) -> Column:
            best = final_state["best"]
            start_pos = find_last_position(
                best["last"], lambda pos: bigrams[pos] == best["opening"]
            )
            match = struct(
                best["weakness"].alias("weakness"),
                find_last_position(start_pos, lambda pos: is_unmatched(pos - 1)).alias(
                    "first_word"
                ),
                (best["last"] + 1).alias("last_word"),
                template["license_id"].alias("license_id"),
                best["dice"].alias("dice"),
            )
            return when(best.isNotNull(), match)

        end_positions = F.filter(
            transform(bigrams, lambda _, pos: pos), is_candidate_end
        )
        initial_state = make_state(
            lit(0), array().cast("array<long>"), lit(None).cast(_PASSAGE_SCHEMA)
        )
        return aggregate(end_positions, initial_state, update_state, build_match)

    return bind_once(
        transform(bigrams, lambda bigram: array_contains(template_bigrams, bigram)),
        scan_passages,
    )


def _find_best_match_ending_at(
    recent: Column, end_pos: Column, template: Column, min_dice: float
) -> Column:
    """Find the best passage ending at `end_pos`, given the distinct bigrams, most recent first."""

    def min_size_containing(bigram: Column) -> Column:
        return array_position(recent, bigram).cast("int")

    def select_best_passage(min_size: Column) -> Column:
        def score_passage(bigram: Column, index: Column) -> Column:
            n_shared = index + 1
            size = greatest(min_size_containing(bigram), min_size)
            dice = _dice_coefficient(n_shared, size, template)
            return struct(-n_shared * dice, end_pos, recent[size - 1], dice).cast(
                _PASSAGE_SCHEMA
            )

        passages = transform(
            array_intersect(recent, template["bigrams"]), score_passage
        )
        return array_min(
            F.filter(passages, lambda passage: passage["dice"] >= min_dice)
        )

    has_required = forall(
        template["required"], lambda bigram: array_contains(recent, bigram)
    )
    required_size = array_max(transform(template["required"], min_size_containing))
    return when(has_required, bind_once(required_size, select_best_passage))


def _matches_overlap(left: Column, right: Column) -> Column:
    return (left["first_word"] <= right["last_word"]) & (
        right["first_word"] <= left["last_word"]
    )
