"""Determine which master data statements would succeed under serial execution, without running them serially.

A statement's outcome depends on earlier statements on other tables: a product requires its supplier to exist, and a
supplier can be deleted only once no product references it. The job therefore uses fixed-point iteration: it starts
from an estimate of which statements are allowed, computes the state each would see in one pass, corrects the estimate,
and repeats until it converges. Each pass is correct at least up to the first statement that it corrects, so the result
matches serial execution exactly. Long runs on one key, retries and long chains of key changes, whether they
succeed or block each other, need no extra passes. Other cascading rejections add one pass each, but after the first
two passes only the groups of related statements that have not converged are re-evaluated.

Keys are distinct from row identity. A *slot* is a table-qualified key, encoded as ``table:key``. A *row* occupies a
slot and keeps its identity when its key changes. Foreign keys (*links*) reference rows, so key changes cascade to them.
A stored row is identified by its initial slot, and a new row by the statement that creates it. An orphaned stored
foreign key references a *vacant* slot; it resolves to that slot's first occupant (its *heir*).
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.graphs import connected_components, resolve_chains
from tillwright.operators.ranking import least_per_group
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.changes.pending import (
    DUPLICATE_KEY,
    DUPLICATE_NAME,
    IN_USE,
    NOT_FOUND,
    UNKNOWN_PARENT,
    is_operation,
)
from tillwright.schema import BRANCH, CITY, DELETE, INSERT, UPDATE
from tillwright.workspace import run_in_parallel, materialize, materialize_with_metrics

# Slot event types: insert a row if the slot is empty, move a row in from another slot, and empty the slot.
_OFFER = "offer"
_CARRY = "carry"
_VACATE = "vacate"
# Computing the groups costs about as much as a pass, and most queues converge within this many passes.
FULL_PASSES = 2


@dataclass(frozen=True)
class StatementOutcomes:
    """The resolved outcomes of a queue of master data statements.

    ``statements`` holds each ``seq`` with its rejection ``reason`` (null if applied), the ``row`` that it wrote, the
    ``parent`` row that it referenced, and the slot in which it ``registers`` that parent as a new city.

    ``heirs`` holds, for each ``slot`` referenced by stored foreign keys, the first ``row`` to occupy it and the
    seq at which it did (``since``).
    """

    statements: DataFrame
    heirs: DataFrame


def encode_slot(table: Column, key: Column) -> Column:
    """Encode a slot as ``table:key``, or return null if the key is null."""
    return F.concat(table, F.lit(":"), key.cast("string"))


def extract_slot_key(slot: str) -> Column:
    """Extract the key from a ``table:key`` column."""
    return F.expr(f"substring({slot}, instr({slot}, ':') + 1)")


def settle(
    statements: DataFrame, stored: DataFrame, references: DataFrame
) -> StatementOutcomes:
    """Resolve the outcomes of valid statements by checking them against each other and the relevant stored rows.

    ``statements`` has ``seq``, ``tabla``, ``operacion``, ``slot``, ``new_slot``, ``sets_link``, ``link_slot`` and
    the ``name`` written to a table with a unique name constraint. ``stored`` has ``tabla``, ``slot``, ``link_slot``
    and ``name``. ``references`` has the number of stored rows (``n_rows``) that reference each ``slot``.
    """
    # Deletes start out rejected: wrongly assuming that one succeeds would hide the row from all later statements.
    estimate = statements.withColumns(
        {
            "allowed": ~is_operation(DELETE),
            "offered_city": _city_slot(F.col("link_slot")),
        }
    )
    estimate_columns = estimate.columns
    groups = None
    converged_outcomes = []
    converged_occupants = []
    for pass_number in count(1):
        matched, first_occupants = _meet_rows(estimate, stored)
        resolved_refs = materialize(references.join(first_occupants, "slot"))
        row_history = materialize(
            _add_previous_row_state(matched, stored, first_occupants)
        )
        reevaluated = _reassess(
            row_history, _find_conflicts(row_history, resolved_refs)
        )
        outcomes, metrics = materialize_with_metrics(
            reevaluated, wrong=F.count_if("corrected"), waits=F.count("waits_for")
        )
        if not metrics["wrong"]:
            final_outcomes = union_all([*converged_outcomes, outcomes]).select(
                "seq", "reason", "row", "parent", "registers"
            )
            return StatementOutcomes(
                materialize(final_outcomes) if converged_outcomes else final_outcomes,
                union_all([*converged_occupants, resolved_refs])
                .select("slot", "row", "since")
                .distinct(),
            )
        if pass_number >= FULL_PASSES:
            groups = (
                materialize(_group_related_slots(outcomes, stored))
                if groups is None
                else groups
            )
            active_groups = groups.join(
                outcomes.filter("corrected").select("slot").distinct(), "slot"
            ).select("group")
            groups = materialize(
                lookup_join(groups, active_groups.distinct(), "group", "left_semi")
            )
            converged_outcomes.append(
                lookup_join(outcomes, groups, "slot", "left_anti")
            )
            converged_occupants.append(resolved_refs.join(groups, "slot", "left_anti"))
            outcomes, stored, references = _filter_to_groups(
                groups, outcomes, stored, references
            )
        estimate = (
            materialize(_propagate_outcomes(outcomes)) if metrics["waits"] else outcomes
        ).select(*estimate_columns)


def _group_related_slots(statements: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a connected component (``group``). Statements in different groups are independent.

    Edges connect the two slots of a key change and the rows that share a name. A foreign key connects a row to its
    parent, unless that parent is stored and no statement deletes it or changes its key. An isolated slot is included
    only if one of its statements was ``corrected``; otherwise it has converged.
    """
    vacating_slots = (
        statements.filter(is_operation(DELETE) | F.isnotnull("new_slot"))
        .select("slot")
        .distinct()
    )
    stable_parents = stored.join(vacating_slots, "slot", "left_anti").selectExpr(
        "slot AS link_slot", "true AS parent_lasts"
    )
    rows = lookup_join(
        statements.unionByName(stored, allowMissingColumns=True),
        stable_parents,
        "link_slot",
        "left",
    )
    parent = F.when(F.isnull("parent_lasts"), F.col("link_slot"))
    self_loop = F.when(F.col("corrected"), F.col("slot"))
    neighbours = F.array(
        self_loop, "new_slot", parent, F.concat("tabla", F.lit("="), "name")
    )
    return connected_components(
        rows.select("slot", F.explode(neighbours)).toDF("a", "b").dropna()
    ).toDF("slot", "group")


def _filter_to_groups(
    groups: DataFrame, outcomes: DataFrame, stored: DataFrame, references: DataFrame
) -> list[DataFrame]:
    """Filter the statements, stored rows and reference counts to ``groups``, keeping referenced parent rows too."""
    statements = materialize(lookup_join(outcomes, groups, "slot", "left_semi"))
    slots = groups.select("slot").union(statements.select("link_slot")).distinct()
    rows = stored.join(slots, "slot", "left_semi")
    parents = stored.join(
        rows.selectExpr("link_slot AS slot").distinct(), "slot", "left_semi"
    )
    filtered_dfs = {
        "rows": rows.unionByName(parents).distinct(),
        "links": references.join(groups, "slot", "left_semi"),
    }
    tasks = {name: partial(materialize, df) for name, df in filtered_dfs.items()}
    return [statements, *run_in_parallel(groups.sparkSession, tasks).values()]


def _propagate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Propagate corrected estimates along chains of key changes, where each needs the previous one to free a key."""
    flipped = F.col("allowed") != F.col("was_allowed")
    nodes = outcomes.filter(flipped | F.isnotnull("waits_for")).select(
        F.col("seq").alias("node"),
        F.when(~flipped, F.col("waits_for")).alias("next"),
        F.when(flipped & F.col("corrected"), F.col("allowed")).alias("value"),
    )
    propagated = resolve_chains(nodes).selectExpr("node AS seq", "value AS fate")
    return outcomes.join(propagated, "seq", "left").withColumn(
        "allowed", F.coalesce("fate", "allowed")
    )


def _statement_label(prefix: str) -> Column:
    return F.concat(F.lit(f"{prefix}#"), F.col("seq").cast("string"))


def _city_slot(slot: Column) -> Column:
    return F.when(slot.startswith(f"{CITY.name}:"), slot)


def _slot_if_vacant(link: str) -> Column:
    """Return the slot that a foreign key references if no row occupied it before this statement, else null."""
    return F.when(
        F.expr(f"{link}.since IS NULL OR {link}.since >= seq"), F.col(f"{link}.vacant")
    )


def _meet_rows(estimate: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match statements to the rows at their key, new key and foreign key, and find each slot's first occupant."""
    accesses = materialize(_resolve_slot_events(estimate, stored))
    # An insert resolves to the row moved into its slot earlier, if any. A move resolves to the row in its source slot.
    is_insert = F.col("event") == _OFFER
    is_move = (F.col("event") == _VACATE) & F.isnotnull("mark")
    nodes = accesses.filter(is_insert | is_move).select(
        "mark", "found", F.when(is_insert, F.col("mark"))
    )
    row_ids = (
        resolve_chains(nodes.toDF("node", "next", "value"))
        .selectExpr("node AS mark", "value AS row")
        .dropna()
    )

    role_aggs = [
        F.expr(f"max(row) FILTER (WHERE role = '{role}') AS at_{role}")
        for role in ("key", "new_key", "link")
    ]
    new_key_contested = F.expr(
        "bool_or(role = 'new_key' AND found IS NOT NULL) AS new_key_contested"
    )
    relevant_accesses = accesses.filter(F.isnotnull("found") | F.isnotnull("waits_for"))
    rows_by_statement = (
        lookup_join(
            relevant_accesses,
            row_ids.withColumnRenamed("mark", "found"),
            "found",
            "left",
        )
        .groupBy("seq")
        .agg(*role_aggs, new_key_contested, F.max("waits_for").alias("waits_for"))
    )
    matched = estimate.join(rows_by_statement, "seq", "left")
    occupants = accesses.filter(F.col("event").isin(_OFFER, _CARRY)).join(
        row_ids, "mark"
    )
    first_occupants = least_per_group(
        occupants.selectExpr("slot", "seq AS since", "row"), ["slot"], ["since"]
    )
    results = run_in_parallel(
        estimate.sparkSession,
        {
            "met": lambda: materialize(matched),
            "heirs": lambda: materialize(first_occupants),
        },
    )
    return results["met"], results["heirs"]


def _resolve_slot_events(estimate: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each slot access with the ``event`` it causes and the label left by the previous event (``found``).

    A key change depends on (``waits_for``) the previous statement on its new key, if that statement tries to free
    the key and has the same estimated outcome.
    """

    def build_access(role: str, slot: Column, event: Column, label: Column) -> Column:
        return F.struct(
            F.lit(role).alias("role"),
            slot.alias("slot"),
            event.alias("event"),
            label.alias("mark"),
        )

    allowed = F.col("allowed")
    is_insert = is_operation(INSERT)
    is_move = F.isnotnull("new_slot")
    vacates_slot = is_operation(DELETE) | is_move
    may_insert_city = F.isnotnull("offered_city")
    key_event = F.when(allowed & is_insert, _OFFER).when(
        allowed & vacates_slot, _VACATE
    )
    access_structs = F.array(
        build_access(
            "key",
            F.col("slot"),
            key_event,
            F.when(is_insert, _statement_label("new")).when(
                is_move, _statement_label("moved")
            ),
        ),
        build_access(
            "new_key",
            F.col("new_slot"),
            F.when(allowed, _CARRY),
            _statement_label("moved"),
        ),
        build_access(
            "link",
            F.coalesce("link_slot", "offered_city"),
            F.when(may_insert_city, _OFFER),
            _statement_label("city"),
        ),
    )
    accesses = estimate.select(
        "seq", allowed, vacates_slot.alias("leaves"), F.inline(access_structs)
    ).filter(F.isnotnull("slot"))
    initial_events = stored.selectExpr("slot", f"'{_OFFER}' AS event", "slot AS mark")

    # An insert event directly after another is a no-op, because the slot must already be occupied.
    event = F.when(
        ~((F.col("event") == _OFFER) & F.col("last_event").eqNullSafe(_OFFER)),
        F.col("event"),
    )
    state_after = F.when(
        event.isNotNull(),
        F.struct(F.when(event != _VACATE, F.col("mark")).alias("mark")),
    )
    attempt = F.when(
        F.expr("leaves AND role != 'link'"), F.struct("seq", "role", allowed)
    )
    dependency_seq = F.expr(
        "IF(role = 'new_key' AND before.role = 'key' AND before.allowed = allowed, before.seq, NULL)"
    )
    return (
        Timeline.of(
            accesses.unionByName(initial_events, allowMissingColumns=True),
            ["slot"],
            ["seq"],
        )
        .look_back(last={"last_event": F.col("event"), "before": attempt})
        .look_back(last={"content": state_after})
        .rows.withColumns(
            {
                "event": event,
                "found": F.col("content.mark"),
                "waits_for": dependency_seq,
            }
        )
        .select("seq", "role", "slot", "event", "mark", "found", "waits_for")
    )


def _add_previous_row_state(
    met: DataFrame, stored: DataFrame, heirs: DataFrame
) -> DataFrame:
    """Add the ``old_name`` and ``old_link`` of each statement's row. Stored rows are included with a null ``seq``.

    The ``link`` struct holds a foreign key's ``parent`` row. A stored foreign key to a ``vacant`` slot has that
    parent only once the slot is first occupied (``since``). ``target`` holds ``vacant`` and ``since`` for the slot
    that a statement references.
    """
    is_insert = is_operation(INSERT)
    is_stored = F.isnull("seq")
    passes_key_check = F.isnull("at_key") == is_insert
    references_city = F.isnotnull(_city_slot(F.coalesce("link_slot", "offered_city")))
    statements = met.withColumns(
        {
            "row": F.when(is_insert, _statement_label("new")).otherwise(
                F.col("at_key")
            ),
            "parent": F.coalesce(
                "at_link", F.when(references_city, _statement_label("city"))
            ),
            "key_fits": passes_key_check,
            "effective": F.col("allowed") & passes_key_check,
        }
    )
    initial_rows = stored.selectExpr(
        "tabla",
        "slot AS row",
        "name",
        "link_slot",
        "true AS sets_link",
        "true AS effective",
    )
    first_occupants = heirs.selectExpr("slot AS link_slot", "row AS heir", "since")
    writes = statements.unionByName(initial_rows, allowMissingColumns=True)
    events = lookup_join(writes, first_occupants, "link_slot", "left")

    vacant_slot = F.when(F.isnull("heir") | F.isnotnull("since"), F.col("link_slot"))
    fk = F.struct(
        F.when(is_stored, F.col("heir")).otherwise(F.col("parent")).alias("parent"),
        F.when(is_stored, F.col("since")).alias("since"),
        F.when(is_stored, vacant_slot).alias("vacant"),
    )
    events = events.withColumns(
        {"link": fk, "target": F.struct("since", vacant_slot.alias("vacant"))}
    )
    written_values = {
        "old_name": F.when(F.col("effective"), F.col("name")),
        "old_link": F.when(F.col("effective") & F.col("sets_link"), F.col("link")),
    }
    return (
        Timeline.of(events, ["row"], ["seq"], keys_like=writes)
        .look_back(last=written_values)
        .rows
    )


def _find_conflicts(row_history: DataFrame, resolved_refs: DataFrame) -> DataFrame:
    """Return the ``seq`` of each statement that writes a duplicate name or deletes a row that is still referenced.

    Both checks use running counts: rows per name, and references per row. An entry with a ``limit``
    conflicts if the count before its statement exceeds that limit.
    """
    is_delete = is_operation(DELETE)
    sets_fk = F.col("sets_link") & F.isnotnull("seq")
    entries = F.array(
        *_name_counter_entries(),
        _counter_delta_entry(
            F.when(is_delete | sets_fk, F.col("old_link.parent")),
            -1,
            F.col("old_link.since"),
        ),
        _counter_delta_entry(F.when(sets_fk, F.col("parent")), +1),
        _counter_limit_entry(F.when(is_delete, F.col("row")), F.lit(0)),
    )
    stored_ref_counts = resolved_refs.selectExpr(
        "row AS counter", "since AS seq", "n_rows AS step", "NULL AS limit"
    )
    counter_entries = (
        row_history.select(F.inline(entries))
        .filter(F.isnotnull("counter"))
        .unionByName(stored_ref_counts)
    )
    timeline = Timeline.of(
        counter_entries.withColumn("is_step", F.isnull("limit")),
        ["counter"],
        ["seq", "is_step"],
    )
    running_counts = timeline.look_back(total={"count": F.col("step")}).rows
    return running_counts.filter("count > limit AND seq IS NOT NULL").select("seq")


def _name_counter_entries() -> list[Column]:
    """Build the counter entries that enforce unique names: table-wide for suppliers, and per city for branches.

    A stored branch whose city is missing is counted under the vacant slot, and also under that slot's first occupant
    once there is one. This ensures that no statement's count depends on a later statement.
    """
    is_branch = F.col("tabla") == BRANCH.name
    sets_fk = F.col("sets_link")
    is_delete = is_operation(DELETE)
    writes_name = (F.isnotnull("name") & ~is_delete.eqNullSafe(True)) | (
        sets_fk & is_branch
    )
    old_name = F.when(writes_name | is_delete, F.col("old_name"))
    old_fk = F.col("old_link")
    new_name = F.when(writes_name, F.coalesce("name", "old_name"))
    new_fk = F.when(sets_fk, F.col("link")).otherwise(old_fk)

    def build_counter_key(name: Column, city: Column) -> Column:
        scope = F.when(is_branch, city).otherwise(F.col("tabla"))
        return F.when(
            name.isNotNull() & scope.isNotNull(), F.to_json(F.array(scope, name))
        )

    def build_deltas(name: Column, link: Column, delta: int) -> list[Column]:
        parent_entry = _counter_delta_entry(
            build_counter_key(name, link["parent"]),
            delta,
            F.when(is_branch, link["since"]),
        )
        return [
            parent_entry,
            _counter_delta_entry(
                F.when(is_branch, build_counter_key(name, link["vacant"])), delta
            ),
        ]

    new_vacant_slot = F.when(sets_fk, _slot_if_vacant("target")).otherwise(
        _slot_if_vacant("old_link")
    )
    old_key = build_counter_key(
        old_name, F.coalesce(_slot_if_vacant("old_link"), old_fk["parent"])
    )
    new_key = build_counter_key(new_name, F.coalesce(new_vacant_slot, new_fk["parent"]))
    self_count = new_key.eqNullSafe(old_key).cast("int")
    return [
        _counter_limit_entry(new_key, self_count),
        *build_deltas(old_name, old_fk, -1),
        *build_deltas(new_name, new_fk, +1),
    ]


def _counter_delta_entry(
    counter_key: Column, delta: int, min_seq: Column | None = None
) -> Column:
    seq = F.col("seq") if min_seq is None else F.greatest("seq", min_seq)
    return _entry(
        F.when(F.col("effective"), counter_key), seq, F.lit(delta), F.lit(None)
    )


def _counter_limit_entry(counter_key: Column, limit: Column) -> Column:
    return _entry(counter_key, F.col("seq"), F.lit(0), limit)


def _entry(counter_key: Column, seq: Column, delta: Column, limit: Column) -> Column:
    return F.struct(
        counter_key.alias("counter"),
        seq.alias("seq"),
        delta.alias("step"),
        limit.cast("int").alias("limit"),
    )


def _reassess(row_history: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Compute each statement's rejection ``reason`` and next estimate, flagging material changes as ``corrected``.

    Estimates that had no effect are updated too, so that statements which fail the same way are all detected in one
    pass. A statement that matched no row stays allowed, in case a chain of key changes later supplies that row.
    """
    is_insert = is_operation(INSERT)
    passes_key_check = F.col("key_fits")
    new_key_exists = F.isnotnull("at_new_key")
    violation = (
        F.when(new_key_exists, DUPLICATE_KEY)
        .when(F.isnotnull("link_slot") & F.isnull("parent"), UNKNOWN_PARENT)
        .when(
            F.col("conflicts"),
            F.when(is_operation(DELETE), IN_USE).otherwise(DUPLICATE_NAME),
        )
    )
    remains_allowed = F.col("allowed") & ~F.coalesce("new_key_contested", F.lit(False))
    allowed = violation.isNull() & (passes_key_check | is_insert | remains_allowed)
    # An update that does not set the foreign key still registers the row's city if it is missing.
    referenced_slot = F.when(F.col("sets_link"), F.col("link_slot")).when(
        is_operation(UPDATE), _slot_if_vacant("old_link")
    )
    candidate_city = F.when(
        violation.isNull() & passes_key_check, _city_slot(referenced_slot)
    )
    outcome_changed = (allowed != F.col("allowed")) & (
        passes_key_check | new_key_exists
    )
    city_affects_result = F.isnull("at_link") | (
        candidate_city.isNotNull() & ~F.col("sets_link")
    )
    return (
        row_history.filter(F.isnotnull("seq"))
        .join(conflicts.withColumn("conflicts", F.lit(True)), "seq", "left")
        .withColumns(
            {
                "reason": F.when(passes_key_check, violation)
                .when(is_insert, DUPLICATE_KEY)
                .otherwise(NOT_FOUND),
                "registers": F.when(F.isnull("at_link"), candidate_city),
                "corrected": outcome_changed
                | (
                    ~candidate_city.eqNullSafe(F.col("offered_city"))
                    & city_affects_result
                ),
                "was_allowed": F.col("allowed"),
                "allowed": allowed,
                "offered_city": candidate_city,
            }
        )
    )
