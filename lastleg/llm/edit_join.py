"""Find lines within a bounded edit distance of an earlier line, using only built-in Spark functions.

See Li et al., "Pass-Join" (2011). Each line is split into `max_edits` + 1 segments, so a near-duplicate contains at
least one of them unchanged, near its original position. Segments are indexed by line length and segment number. Each
line probes the index with the few substrings that could match, and candidates are verified by bit-parallel edit
distance.

Lines with the same segment key form a group. Those that own the segment are queries (`seeks`), which search for an
earlier match among all lines that probed it. Groups with few queries emit candidate pairs directly. Skewed groups never
do: their queries are first compared with the earliest one, the representative, and stop searching if they match. The
group is then split recursively with one of two strategies:

* By segments of the remaining text. Boundaries are placed where the lines typically differ, so no segment is wasted on
  fixed template text.
* By the positions where lines diverge from the group's common text, scanning forwards and backwards. This separates
  copies of a line that were edited at different positions and would otherwise keep sharing most segments.

Neither strategy separates near-duplicates, so the small sample used to choose between them cannot affect the result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lastleg.llm.edit_distance import (
    banded_distance,
    common_affix_length,
    mismatch_positions,
)
from lastleg.llm.steps import sql_let, checkpoint, run_and_checkpoint
from lastleg.operators.joins import broadcast_if_small

# Mismatches caused by one edit are adjacent, so positions are bucketed to limit the number of groups per line.
_POSITION_CHARS = 8
_QUERY_SAMPLE_SIZE = 9
_LINES_PER_TASK = 5_000

_OWN_SEGMENT_CONDITION = "probe.longer_by = 0 AND probe.shift = 0"


@dataclass(frozen=True)
class Candidates:
    """Completed and pending comparisons between lines, identified by `rank`.

    `tested` has one row per comparison with a representative, with the result in `is_copy`. `pairs` has the distinct
    (`rank`, `earlier`) candidate pairs that still need verification.
    """

    tested: DataFrame
    pairs: DataFrame


def find_near_duplicates(lines: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Return the `line_id` of each `line` within `max_edits` edits of one with a lower `place`. Ids may repeat.

    Every `length` must exceed `max_edits`.
    """
    candidate_lines = checkpoint(
        lines.join(
            broadcast_if_small(_find_lines_sharing_segment(lines, max_edits)),
            "line_id",
            "left_semi",
        )
    )
    num_tasks = _choose_task_count(lines.sparkSession, candidate_lines.count())
    ranked = checkpoint(
        candidate_lines.orderBy("place")
        .selectExpr("*", "monotonically_increasing_id() AS rank")
        .coalesce(num_tasks)
    )
    candidates = find_candidates(ranked, max_edits, crowd)
    earlier_lines = ranked.selectExpr("rank AS earlier", "line AS other")
    pairs = (
        candidates.pairs.join(earlier_lines, "earlier")
        .coalesce(num_tasks)
        .join(ranked, "rank")
    )
    pair_matches = pairs.filter(
        f"{banded_distance('line', 'other', max_edits)} <= {max_edits}"
    )
    representative_matches = ranked.join(
        candidates.tested.filter("is_copy"), "rank", "left_semi"
    )
    return (
        pair_matches.select("line_id")
        .coalesce(num_tasks)
        .union(representative_matches.select("line_id").coalesce(num_tasks))
    )


def find_candidates(lines: DataFrame, max_edits: int, crowd: int) -> Candidates:
    """Generate candidate pairs by grouping materialised rows of `rank` and `line`.

    Groups with more than `crowd` pairs are split until lines average at most `crowd` / 2 comparisons. After that, only
    groups with more than `crowd`**2 queries are split, so that each group's pairs fit in one task. The total number of
    pairs is therefore linear in the number of lines.
    """
    if crowd < 1:
        raise ValueError("a group must be allowed one seeker")
    spark = lines.sparkSession
    num_lines = lines.count()
    pair_budget = crowd / 2 * num_lines
    num_tasks = _choose_task_count(spark, num_lines)
    members = lines.selectExpr(
        "rank", "line", "rank AS member", "line AS rest", "length(line) AS length"
    )
    entries = _with_even_segments(members, max_edits, "true").selectExpr(
        "*", "probe.longer_by", f"{_OWN_SEGMENT_CONDITION} AS seeks"
    )
    comparisons = [lines.selectExpr("rank", "false AS is_copy").filter("false")]
    final_groups = []
    while True:
        grouped = run_and_checkpoint(
            spark, lambda: _filter_active_groups(entries, num_tasks)
        )
        num_pairs = (
            grouped.filter("seeks")
            .selectExpr("coalesce(sum(members - 1D), 0)")
            .first()[0]
        )
        max_queries = (
            crowd**2 if num_pairs <= pair_budget else f"greatest(1, {crowd} / members)"
        )
        final_groups.append(grouped.filter(f"seekers <= {max_queries}"))
        if (skewed_groups := grouped.filter(f"seekers > {max_queries}")).isEmpty():
            break
        joined = _remove_shared_segment(skewed_groups, members).coalesce(num_tasks)
        members = run_and_checkpoint(
            spark,
            lambda: _compare_to_representatives(
                checkpoint(joined), max_edits, num_tasks
            ),
        )
        comparisons.append(
            members.filter("is_copy IS NOT NULL").select("rank", "is_copy")
        )
        entries = _split_groups(members, max_edits)

    tested = reduce(DataFrame.union, comparisons)
    groups = reduce(DataFrame.union, final_groups)
    queries = (
        groups.filter("seeks")
        .select("key", "rank")
        .join(tested.filter("is_copy"), "rank", "left_anti")
    )
    pairs = (
        groups.selectExpr("key", "rank AS earlier")
        .join(queries.coalesce(num_tasks), "key")
        .filter("earlier < rank")
    )
    return Candidates(
        tested,
        pairs.select("rank", "earlier")
        .coalesce(num_tasks)
        .distinct()
        .coalesce(num_tasks),
    )


def _choose_task_count(spark: SparkSession, num_lines: int) -> int:
    """Return the task count per step. Shuffle partitions are sized for the full corpus, but few lines get here."""
    return max(spark.sparkContext.defaultParallelism, num_lines // _LINES_PER_TASK)


def _probes_sql(max_edits: int, condition: str) -> str:
    """Build SQL that emits one `probe` per valid length difference (`longer_by`), segment `number` and `shift`.

    Some unchanged segment has at most `number` edits before it and the remaining edits after, which bounds its shift.
    """
    probes = [
        f"named_struct('longer_by', {length_diff}, 'number', {segment_index}, 'shift', {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    return f"explode(filter(array({', '.join(probes)}), probe -> {condition})) AS probe"


def _with_segment(
    df: DataFrame,
    text: str,
    length: str,
    prefix_len: str,
    suffix_len: str,
    max_edits: int,
) -> DataFrame:
    """Add the segment `start`, `size` and join `key` for each row's `probe`.

    The text between a query's prefix and suffix is split evenly, and the first and last segments extend to its ends.
    """

    def boundary_sql(index: str) -> str:
        interior = f"{prefix_len} + int(bigint(sought - {prefix_len} - {suffix_len}) * {index} div {max_edits + 1})"
        return f"CASE WHEN {index} = 0 THEN 0 WHEN {index} > {max_edits} THEN sought ELSE {interior} END"

    start = boundary_sql("probe.number")
    end = boundary_sql("(probe.number + 1)")
    return (
        df.selectExpr("*", f"{length} - probe.longer_by AS sought")
        .selectExpr("*", f"{start} + probe.shift AS start", f"{end} - {start} AS size")
        .selectExpr(
            "*",
            f"xxhash64(sought, probe.number, substr({text}, start + 1, size)) AS key",
        )
    )


def _with_even_segments(lines: DataFrame, max_edits: int, condition: str) -> DataFrame:
    return _with_segment(
        lines.selectExpr("*", _probes_sql(max_edits, condition)),
        "line",
        "length",
        "0",
        "0",
        max_edits,
    )


def _find_lines_sharing_segment(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of each line on either side of a segment match. This filters out most lines.

    Lines only need to probe for equal or shorter lengths, and the index only needs one owner per segment.
    """
    index = checkpoint(
        _with_even_segments(lines, max_edits, _OWN_SEGMENT_CONDITION)
        .groupBy("key")
        .agg(expr("min(line_id) AS owner"))
    )
    hits = (
        _with_even_segments(lines, max_edits, "probe.longer_by >= 0")
        .select("key", "line_id")
        .join(index, "key")
    )
    return (
        hits.filter("line_id != owner")
        .selectExpr("explode(array(line_id, owner)) AS line_id")
        .distinct()
    )


def _filter_active_groups(entries: DataFrame, num_tasks: int) -> DataFrame:
    """Keep entries of groups where a query has an earlier line, adding the `seekers` (query) and `members` counts.

    Lines ranked after a group's last query are dropped, since no query in the group can match them.
    """
    entries = entries.select(
        "key", "member", "rank", "seeks", "longer_by", "start", "size"
    )
    count_exprs = "count_if(seeks) AS seekers", "count(*) AS members"
    rank_exprs = (
        "min(rank) AS first_member",
        "max(if(seeks, rank, NULL)) AS last_seeker",
    )
    groups = (
        entries.groupBy("key")
        .agg(*map(expr, count_exprs + rank_exprs))
        .filter("first_member < last_seeker")
    )
    active_groups = broadcast_if_small(groups.drop("first_member").coalesce(num_tasks))
    return (
        entries.join(active_groups, "key")
        .filter("rank <= last_seeker")
        .drop("last_seeker")
    )


def _remove_shared_segment(skewed_groups: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members of the skewed groups, with each group's shared segment removed from `rest`."""
    joined = skewed_groups.join(members.select("member", "line", "rest"), "member")
    remainder = "overlay(rest PLACING '' FROM start + 1 FOR size) AS rest"
    return joined.selectExpr("key", "rank", "longer_by", "line", remainder, "seeks")


def _compare_to_representatives(
    members: DataFrame, max_edits: int, num_tasks: int
) -> DataFrame:
    """Deduplicate members, flag queries that match their representative as `is_copy`, and attach the split plan."""
    deduplicated = members.groupBy(*members.drop("seeks").columns).agg(
        expr("max(seeks) AS seeks")
    )
    is_match = f"{banded_distance('line', 'first_line', max_edits)} <= {max_edits}"
    split_plans = broadcast_if_small(_plan_group_splits(members, max_edits, num_tasks))
    return (
        deduplicated.join(split_plans, "key")
        .coalesce(num_tasks)
        .selectExpr(
            "* EXCEPT (first_rank, first_line, forwards, backwards, by_place)",
            f"if(seeks AND rank > first_rank, {is_match}, NULL) AS is_copy",
            f"if(by_place, {_mismatch_position_pairs_sql('rest', max_edits)}, NULL) AS places",
            "monotonically_increasing_id() AS member",
        )
    )


def _plan_group_splits(members: DataFrame, max_edits: int, num_tasks: int) -> DataFrame:
    """Select each group's representative and choose a split strategy from a sample of its queries.

    `by_place` is true if splitting by mismatch position would halve the sample's pairs. `head` and `tail` are the
    median prefix and suffix lengths that the sample shares with `model`, the representative's remaining text.
    """
    earliest = (
        "min(struct(rank AS first_rank, line AS first_line, rest AS model)) AS earliest"
    )
    sample_sql = ", ".join(
        f"min_by(rest, xxhash64({seed}, key, rank))"
        for seed in range(_QUERY_SAMPLE_SIZE)
    )
    groups = (
        members.filter("seeks")
        .groupBy("key")
        .agg(expr(earliest), expr(f"array({sample_sql}) AS sample"))
    )
    groups = groups.selectExpr(
        "key", "earliest.*", "array_except(sample, array(earliest.model)) AS sample"
    )
    has_scattered_edits = f"size(sample) > 1 AND length(model) - _heads[0] - _tails[0] > {2 * _POSITION_CHARS}"
    split_plan = sql_let(
        """named_struct(
            'by_place', coalesce(2 * _best.shared <= size(sample) * (size(sample) - 1), false),
            'forwards', _best.forwards,
            'backwards', _best.backwards,
            'head', get(_heads, (size(sample) - 1) div 2),
            'tail', get(_tails, (size(sample) - 1) div 2))""",
        _heads=f"sort_array(transform(sample, _drawn -> {common_affix_length('left', '_drawn', 'model')}))",
        _tails=f"sort_array(transform(sample, _drawn -> {common_affix_length('right', '_drawn', 'model')}))",
        _best=f"if({has_scattered_edits}, {_best_reference_texts_sql(max_edits)}, NULL)",
    )
    return groups.coalesce(num_tasks).selectExpr(
        "* EXCEPT (sample, model)", f"inline(array({split_plan}))"
    )


def _best_reference_texts_sql(max_edits: int) -> str:
    """Select the `forwards` and `backwards` reference texts, with the sample's position collision count as `shared`.

    All lines diverge from `model` wherever it has an edit of its own, masking any differences between two such edits.
    The texts that match the common text for longest are used instead if they partition the sample better.
    """
    texts = "array_union(sample, array(model))"
    longest_matches = map(
        _text_with_longest_shared_prefix_sql,
        (texts, f"transform({texts}, _drawn -> reverse(_drawn))"),
    )
    scored = sql_let(
        """named_struct(
            'work', _work, 'choice', _choice, 'shared', _work - size(_all),
            'forwards', forwards, 'backwards', backwards)""",
        forwards="_texts[0]",
        backwards="_texts[1]",
        _all=f"flatten(transform(sample, _drawn -> {_mismatch_position_pairs_sql('_drawn', max_edits)}))",
        _work="aggregate(_all, 0, (_sum, _one) -> _sum + size(_all) - size(array_remove(_all, _one)))",
    )
    choices = (
        f"array(array(model, reverse(model)), array({', '.join(longest_matches)}))"
    )
    return f"array_min(transform({choices}, (_texts, _choice) -> {scored}))"


def _text_with_longest_shared_prefix_sql(texts: str) -> str:
    """Among distinct texts, select the one sharing the longest prefix with another, its neighbour in sort order."""
    prefix_len = sql_let(
        common_affix_length("left", "_text", "_next"),
        _next="coalesce(get(_sorted, _number + 1), '')",
    )
    scored = f"transform(_sorted, (_text, _number) -> named_struct('shared', {prefix_len}, 'text', _text))"
    return sql_let(f"array_max({scored}).text", _sorted=f"sort_array({texts})")


def _mismatch_position_pairs_sql(remainder: str, max_edits: int) -> str:
    """Hash each pair of mismatch buckets: `remainder` against `forwards`, and its reverse against `backwards`."""

    def bucket_positions(positions: str) -> str:
        return f"array_distinct(transform({positions}, _place -> _place div {_POSITION_CHARS}))"

    return sql_let(
        "flatten(transform(_fronts, _front -> transform(_backs, _back -> xxhash64(_front, _back))))",
        _fronts=bucket_positions(mismatch_positions(remainder, "forwards", max_edits)),
        _backs=bucket_positions(
            sql_let(
                mismatch_positions("_rest", "backwards", max_edits),
                _rest=f"reverse({remainder})",
            )
        ),
    )


def _split_groups(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to its subgroups, with the `start` and `size` of the shared segment, if any."""
    rows = members.selectExpr(
        "* EXCEPT (key, seeks)",
        "key AS parent",
        "seeks AND is_copy IS NOT TRUE AS seeks",
    )
    by_position = rows.selectExpr(
        "*", "explode(places) AS key", "0 AS start", "0 AS size"
    )

    has_room = f"length(rest) - longer_by - head - tail > {max_edits} AS has_room"
    probes = rows.filter("places IS NULL").selectExpr(
        "*", has_room, _probes_sql(max_edits, "probe.longer_by = longer_by")
    )
    affix_lengths = "if(has_room, head, 0)", "if(has_room, tail, 0)"
    by_segment = _with_segment(
        probes, "rest", "length(rest)", *affix_lengths, max_edits
    )

    columns = (
        "xxhash64(parent, key) AS key",
        "member",
        "rank",
        "longer_by",
        "start",
        "size",
    )
    return by_position.selectExpr(*columns, "seeks").union(
        by_segment.selectExpr(*columns, "seeks AND probe.shift = 0")
    )
