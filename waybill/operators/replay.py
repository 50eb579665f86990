"""Batch validation of events from all feeds, equivalent to applying them sequentially.

Each step validates all events of one type against the row versions valid at event time, as computed
so far, and produces new versions. The steps run in a fixed order and repeat until they converge.
No result depends on a later event, so each iteration corrects at least the earliest incorrect
result, and the fixed point matches applying the events in chronological order.

Long dependency chains on a single row, such as its inserts and deletes or its status requests, are
resolved within one step. The iteration count depends only on how often results invalidate each
other across rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_add,
    when,
    xxhash64,
)

from waybill.functions.labels import tracking_number
from waybill.functions.logic import any_of, is_true
from waybill.functions.payloads import to_json_image
from waybill.functions.periods import EPOCH, timestamp_literal
from waybill.operators import grants, loading, registration, replay_events, status
from waybill.operators.feeds import DELETE, INSERT, UPDATE
from waybill.operators.keys import explode_distinct
from waybill.operators.ordered import fits_one_task
from waybill.operators.quota import Quota
from waybill.operators.rate_limit import limit_delete_rate
from waybill.operators.registration import PERSON, ROLES
from waybill.operators.replay_events import (
    CHANGE_STATUS,
    DELETE_PARCEL,
    LOADS,
    REGISTER,
    REQUEST_PRIVILEGE,
    event_tick,
    inserts,
    stack,
)
from waybill.operators.timeline import FOREVER, Index, Timeline, unchanged
from waybill.operators.verdicts import is_accepted, reject
from waybill.operators.write_guards import is_restricted, may_change_password
from waybill.session import changed_settings, run_concurrently
from waybill.sources.catalog import (
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    IMAGE_COLUMNS,
    ROUTE_SEGMENTS,
    MOVEMENTS,
    PARCELS,
    PARTY_COLUMNS,
    ROUTE_COLUMNS,
    ROW_CHANGES,
)
from waybill.sources.readers import TableProvider
from waybill.sources.scratch import materialize
from waybill.sources.spec import TableSpec

logger = logging.getLogger(__name__)

# Operation recorded when a registration matches an existing client, so no write is needed.
_FOUND = "FOUND"

# Child tables whose foreign keys block the deletion of a client or an employee.
_REFERENCING_TABLES = {CLIENTS: PARCELS, EMPLOYEES: MOVEMENTS}

# Query planning dominates the runtime of small batches, and they gain nothing from AQE.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}
_LARGE_BATCH_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


class Replay:
    """Validates events from :func:`replay_events.in_one_order` and builds the resulting versions.

    After :meth:`settle`, ``judged`` holds the validated writes per table and requests per action,
    and ``versions`` holds the history of the rows referenced by the events.
    """

    def __init__(
        self,
        events: Mapping[str, DataFrame],
        n_events: int,
        tables: TableProvider,
        last_ids: Mapping[str, int],
        prior_grants_df: DataFrame,
        recent_deletes_df: DataFrame | None,
    ) -> None:
        self.events = events
        self._tables = tables
        self._last_ids = last_ids
        self._spark = prior_grants_df.sparkSession
        self._earlier_grants = prior_grants_df
        self._recent_deletes = recent_deletes_df
        self._writes = replay_events.plain_writes(events, tables)
        self._named = replay_events.named_rows(
            events, self._writes, tables, last_ids[PARCELS.name]
        )
        self._last_tick = (n_events + 1) * replay_events.TICKS_PER_EVENT
        self.versions = {name: unchanged(df) for name, df in self._named.items()}
        self.judged: dict[str, DataFrame] = {}
        self._checksums: dict[str, int | None] = {}
        self._lasting_uses: dict[str, DataFrame] = {}
        # Count the rows of each action, each table's writes, and each table's versions.
        writes = {f"writes {name}": df for name, df in self._writes.items()}
        input_dfs = {**events, **writes, **self._named}
        counts = self._at_once(
            *(df.count for df in input_dfs.values()),
            *(partial(self._find_lasting_uses, spec) for spec in _REFERENCING_TABLES),
        )
        self._sizes = dict(zip(input_dfs, counts))
        self._sizes |= {f"stored {name}": self._sizes[name] for name in self._named}

    def settle(self) -> None:
        """Validate all events, parent tables before child tables, until the results converge."""
        with self._settings_for(DEPARTMENTS.name, f"writes {DEPARTMENTS.name}"):
            while self._judge_plain(DEPARTMENTS):
                pass
        with self._settings_for(*self.events, *self.versions):
            self._at_once(
                *(partial(self._find_needed, spec) for spec in _REFERENCING_TABLES)
            )
            self._at_once(self._judge_legs, self._settle_staff)
            self._settle_shipments()
            # Adding a scan can block an employee's deletion, and removing one can unblock it.
            while self._find_needed(EMPLOYEES) and self._settle_staff():
                self._settle_shipments()

    def _at_once(self, *steps: Callable[[], object]) -> list:
        """Run steps concurrently. No step may read what another one writes."""
        return run_concurrently(self._spark, *steps)

    def _over(self, *input_names: str) -> Timeline:
        """Return a step's timeline, partitioned according to the row count of its inputs."""
        return Timeline(self._last_tick, sum(self._sizes[name] for name in input_names))

    def _settings_for(self, *input_names: str) -> AbstractContextManager:
        is_small = fits_one_task(self._spark, self._over(*input_names).size)
        settings = _SMALL_BATCH_SETTINGS if is_small else _LARGE_BATCH_SETTINGS
        return changed_settings(self._spark, settings)

    def _settle_staff(self) -> bool:
        """Validate employee writes until convergence and return whether the versions changed."""
        iterations = 0
        while self._judge_plain(EMPLOYEES):
            iterations += 1
        return iterations > 0

    def _settle_shipments(self) -> None:
        """Validate everything downstream of employees. Clients and parcels are interdependent."""

        def validate_delete_attempts() -> None:
            self._judge_grants()
            self._judge_deletes()

        self._at_once(validate_delete_attempts, self._settle_clients)
        parcels_need_validation = True
        while parcels_need_validation:
            while self._judge_parcels():
                self._judge_deletes()
            change_flags = self._at_once(
                self._find_clashes, partial(self._find_needed, CLIENTS)
            )
            parcels_need_validation = any(change_flags) and self._settle_clients()
        self._at_once(
            self._locate_scans, self._locate_status_requests, self._find_lives
        )
        self._reach_scans()
        self._at_once(
            self._settle_movements, partial(self._find_lasting_uses, EMPLOYEES)
        )

    def _settle_clients(self) -> bool:
        """Validate client writes until convergence and return whether the versions changed."""
        iterations = 0
        while self._judge_clients():
            iterations += 1
        return iterations > 0

    def _settle_movements(self) -> None:
        while self._judge_movements():
            pass

    def accepted(self, name: str) -> DataFrame:
        """Return the accepted writes for a table, or the accepted requests for an action."""
        return self.judged[name].filter(is_accepted())

    def history(self, name: str) -> DataFrame:
        """Return all row versions of a table, including rows that no event references."""
        return self.versions[name].unionByName(self._unnamed(name))

    def _unnamed(self, name: str) -> DataFrame:
        return unchanged(
            self._tables[name].join(self._named[name].select("id"), "id", "left_anti")
        )

    def _pin(self, name: str, df: DataFrame, predicate: Column | None = None) -> bool:
        """Materialize a step's result and return whether rows matching ``predicate`` changed."""
        observation = Observation()
        row_hash = xxhash64(to_json_image(struct("*")))
        predicate = lit(True) if predicate is None else predicate
        filtered_hash = when(predicate, row_hash)
        metrics = bit_xor(filtered_hash).alias("sum"), count_if(predicate).alias("size")
        self.judged[name] = materialize(df.observe(observation, *metrics))
        self._sizes[f"judged {name}"] = observation.get["size"]
        previous_checksum, self._checksums[name] = (
            self._checksums.get(name),
            observation.get["sum"],
        )
        logger.debug(
            "judged %s, changed: %s", name, previous_checksum != self._checksums[name]
        )
        return previous_checksum != self._checksums[name]

    def _make_versions(self, spec: TableSpec) -> None:
        """Rebuild a table's row versions by applying its accepted writes to its stored rows."""
        stored_df = self._named[spec.name]
        observation = Observation()
        writes_df = self.accepted(spec.name).filter(col("operation") != _FOUND)
        timeline = self._over(f"stored {spec.name}", f"judged {spec.name}")
        versions_df = timeline.versions(
            stored_df, writes_df, _columns_missing_from_feed(spec, stored_df)
        )
        self.versions[spec.name] = materialize(
            versions_df.observe(observation, count("*").alias("size"))
        )
        self._sizes[spec.name] = observation.get["size"]

    def _by_id(self, name: str) -> Index:
        """Index a table by id, including parcel and movement RLS columns and employee tenants."""
        value_columns = {
            PARCELS.name: ROUTE_COLUMNS,
            MOVEMENTS.name: ["rls_segment_id"],
            EMPLOYEES.name: ["segment_id", xxhash64("password_hash")],
        }
        return Index(name, self.versions[name], ["id"], value_columns.get(name, ["id"]))

    def _by_login(self) -> Index:
        value_columns = ["id", "segment_id", grants.is_writer().cast("bigint")]
        return Index("logins", self.versions[EMPLOYEES.name], ["login"], value_columns)

    def _judge_plain(self, spec: TableSpec) -> bool:
        return self._judge(spec, self._writes[spec.name], f"writes {spec.name}")

    def _judge(
        self,
        spec: TableSpec,
        writes_df: DataFrame,
        *input_names: str,
        removals: DataFrame | None = None,
    ) -> bool:
        """Validate a table's writes and return whether its row versions changed.

        ``removals`` holds the ids and ticks of already validated deletes. ``input_names`` lists
        the sources of both the writes and the removals.
        """
        operation = col("operation")
        reason = col("reason")
        new_image = col("new")
        # A registration consumes an id before a duplicate tracking number is detected.
        is_registration = (col("action") == REGISTER) & (spec is PARCELS)
        needs_id = col("id").isNull() & (
            is_accepted() | is_registration & (reason == "duplicate_key")
        )
        df = self._checked(
            spec, writes_df.withColumn("own_fault", reason), *input_names
        )
        df = self._over(*input_names).draw_ids(df, needs_id, self._last_ids[spec.name])
        new_image = new_image.withField("id", col("id"))
        if spec is PARCELS:
            with_tracking_number = new_image.withField(
                "tracking_number", tracking_number(col("id"))
            )
            new_image = when(is_registration, with_tracking_number).otherwise(new_image)
        df = df.withColumn("new", new_image)
        if removals is not None:
            delete_columns = {"operation": lit(DELETE), "old": lit([0])}
            df = stack([df, removals.withColumns(delete_columns)])

        exists = col("exists")
        duplicate_reason = when((operation == INSERT) & exists, "duplicate_key")
        not_found_reason = when(operation.isin(UPDATE, DELETE) & ~exists, "not_found")
        validated_df = (
            self._over(*input_names)
            .with_existence(df, col("old").isNotNull())
            .select(
                *("tick", "action", "operation", "id", "new"),
                coalesce("own_fault", not_found_reason, reason, duplicate_reason).alias(
                    "reason"
                ),
            )
        )
        if has_changed := self._pin(
            spec.name, validated_df, is_accepted() | is_registration
        ):
            self._make_versions(spec)
        return has_changed

    def _checked(
        self, spec: TableSpec, writes_df: DataFrame, *input_names: str
    ) -> DataFrame:
        """Apply cross-row validation rules and add the existing row's indexed values as ``old``."""
        operation = col("operation")
        old_values = col("old")
        new_image = when(operation.isin(INSERT, UPDATE), col("new"))
        parent_indexes = {
            field.name: self._by_id(field.parent)
            for field in spec.fields
            if field.parent
        }
        lookups = {
            f"parent_{name}": (index, new_image[name])
            for name, index in parent_indexes.items()
        }
        rules = {}
        if spec in (PARCELS, MOVEMENTS):
            is_hidden = ~is_true(array_contains(old_values, col("viewer")))
            rules["not_visible"] = is_restricted() & (operation != INSERT) & is_hidden
        if spec is EMPLOYEES:
            is_password_change = (operation == UPDATE) & (
                old_values[1] != xxhash64(new_image["password_hash"])
            )
            rules["password_protected"] = is_password_change & ~may_change_password()
        orphan_checks = (
            new_image[name].isNotNull() & col(f"parent_{name}").isNull()
            for name in parent_indexes
        )
        rules["unknown_reference"] = any_of(orphan_checks)
        for key in spec.unique:
            unique_index = Index("holders", self.versions[spec.name], key)
            lookups["holder"] = (unique_index, *(new_image[name] for name in key))
            existing_id = col("holder")[0]
            rules["duplicate_key"] = existing_id.isNotNull() & ~existing_id.eqNullSafe(
                col("id")
            )
        timeline = self._over(
            *input_names,
            *{spec.name, *(index.name for index in parent_indexes.values())},
        )
        df = timeline.look_up(writes_df, old=(self._by_id(spec.name), "id"), **lookups)
        if spec in _REFERENCING_TABLES:
            df = df.join(self.judged[f"needed {spec.name}"], "tick", "left")
            rules["referenced"] = col("is_needed")
        return reject(df, **rules)

    def _deletes(self, spec: TableSpec) -> DataFrame:
        return (
            self._writes[spec.name]
            .filter(col("operation") == DELETE)
            .select("tick", "id")
        )

    def _uses(self, spec: TableSpec, child_versions_df: DataFrame) -> DataFrame:
        """Return the validity intervals of references to parent rows targeted by a delete."""
        parent_id = explode_distinct(
            [field.name for field in _REFERENCING_TABLES[spec].links_to(spec.name)]
        ).alias("id")
        references_df = child_versions_df.select(parent_id, "since", "until").distinct()
        return references_df.join(self._deletes(spec), "id", "left_semi")

    def _find_lasting_uses(self, spec: TableSpec) -> None:
        child_versions_df = self._unnamed(_REFERENCING_TABLES[spec].name)
        self._lasting_uses[spec.name] = materialize(self._uses(spec, child_versions_df))

    def _find_needed(self, spec: TableSpec) -> bool:
        """Find deletes of clients or employees that are still referenced at the time of deletion."""
        references_df = self._uses(spec, self.versions[_REFERENCING_TABLES[spec].name])
        reference_index = Index(
            "uses", references_df.union(self._lasting_uses[spec.name]), ["id"]
        )
        timeline = self._over(f"writes {spec.name}", _REFERENCING_TABLES[spec].name)
        blocked_df = timeline.look_up(
            self._deletes(spec), use=(reference_index, "id")
        ).dropna()
        return self._pin(
            f"needed {spec.name}", blocked_df.selectExpr("tick", "true AS is_needed")
        )

    def _judge_legs(self) -> None:
        departments_df = self.versions[DEPARTMENTS.name]
        lookups = {}
        endpoint_columns = {}
        for endpoint, zip_column in loading.ZIP_COLUMNS.items():
            for name, value in (("last", col("id")), ("first", -col("id"))):
                zip_index = Index(name, departments_df, ["zip_code"], [value])
                lookups[f"{name}_{endpoint}"] = (zip_index, zip_column)
            max_id = col(f"last_{endpoint}")[0]
            min_id = -col(f"first_{endpoint}")[0]
            endpoint_columns |= {
                endpoint: min_id,
                f"{endpoint}_matches": when(min_id == max_id, 1).when(
                    min_id < max_id, 2
                ),
            }
        parsed_df = loading.parse_legs(self.events[LOADS[ROUTE_SEGMENTS.name]])
        parsed_df = self._over(LOADS[ROUTE_SEGMENTS.name], DEPARTMENTS.name).look_up(
            parsed_df, **lookups
        )
        segments_df = materialize(
            loading.check_resolved_legs(parsed_df.withColumns(endpoint_columns))
        )
        self._judge(
            ROUTE_SEGMENTS,
            inserts(
                segments_df, LOADS[ROUTE_SEGMENTS.name], ROUTE_SEGMENTS, self._tables
            ),
            LOADS[ROUTE_SEGMENTS.name],
        )

    def _screen_registrations(self) -> None:
        min_id_ranking = [-col("id")]
        segments_df = self.versions[ROUTE_SEGMENTS.name]
        client_index = Index(
            "people", self.versions[CLIENTS.name], PERSON, min_id_ranking, exact=True
        )
        table_names = (
            spec.name for spec in (CLIENTS, EMPLOYEES, ROUTE_SEGMENTS, DEPARTMENTS)
        )
        df = self._over(REGISTER, *table_names).look_up(
            self.events[REGISTER],
            employee=(self._by_login(), "employee_login"),
            asked_leg=(self._by_id(ROUTE_SEGMENTS.name), "segment_id"),
            usual_leg=(
                Index("departures", segments_df, ROUTE_COLUMNS[:1], min_id_ranking),
                ROUTE_COLUMNS[0],
            ),
            **{
                f"has_{endpoint}": (self._by_id(DEPARTMENTS.name), endpoint)
                for endpoint in ROUTE_COLUMNS
            },
            **{
                role: (client_index, *(f"{role}_{name}" for name in PERSON))
                for role in ROLES
            },
        )
        sender_lacks_address, recipient_lacks_address = (
            col(r).isNull() & col(f"{r}_address").isNull() for r in ROLES
        )
        default_segment_id = when(col("segment_id").isNull(), -col("usual_leg")[0])
        resolved_columns = {
            **_employee_columns(),
            **{
                f"has_{endpoint}": col(f"has_{endpoint}").isNotNull()
                for endpoint in ROUTE_COLUMNS
            },
            "leg_id": coalesce(col("asked_leg")[0], default_segment_id),
            "lacks_address": sender_lacks_address
            | recipient_lacks_address & ~registration.is_sent_to_self(),
        }
        validated_df = registration.screen_registrations(
            df.withColumns(resolved_columns)
        )
        self._pin(REGISTER, validated_df, is_accepted())

    def _judge_clients(self) -> bool:
        self._screen_registrations()
        requests_df = self.accepted(REGISTER)
        if "clashes" in self.judged:
            requests_df = requests_df.join(self.judged["clashes"], "tick", "left_anti")
        write_dfs = [self._writes[CLIENTS.name]]
        for tick_offset, role in enumerate(ROLES):
            client_columns = {
                name: col(f"{role}_{name}") for name in [*PERSON, "address"]
            }
            clients_df = (
                requests_df.filter(~registration.is_sent_to_self())
                if tick_offset
                else requests_df
            )
            key_columns = {"tick": col("tick") + tick_offset, "id": -col(role)[0]}
            clients_df = clients_df.withColumns(client_columns | key_columns)
            write_dfs.append(
                inserts(
                    clients_df.filter("id IS NULL"), REGISTER, CLIENTS, self._tables
                )
            )
            match_columns = {"action": lit(REGISTER), "operation": lit(_FOUND)}
            write_dfs.append(
                clients_df.filter("id IS NOT NULL")
                .select("tick", "id")
                .withColumns(match_columns)
            )
        return self._judge(
            CLIENTS, stack(write_dfs), f"writes {CLIENTS.name}", REGISTER, REGISTER
        )

    def _registered(self, spec: TableSpec) -> DataFrame:
        return self.judged[spec.name].filter(col("action") == REGISTER)

    def _judge_parcels(self) -> bool:
        parties = (
            self._registered(CLIENTS)
            .withColumn("turn", col("tick"))
            .groupBy(event_tick())
        )
        parties = parties.agg(min_by("id", "turn"), max_by("id", "turn")).toDF(
            "tick", *PARTY_COLUMNS
        )
        requests_df = self.accepted(REGISTER).join(parties, "tick", "left")
        if PARCELS.name in self.judged:
            tracking_numbers_df = self._registered(PARCELS).select(
                event_tick(), "new.tracking_number"
            )
            requests_df = requests_df.join(tracking_numbers_df, "tick", "left")
        deletes_df = (
            self.accepted(DELETE_PARCEL)
            .selectExpr("parcel_id AS id", "tick")
            .distinct()
        )
        tick = col("tick") + replay_events.PARCEL_TICK
        time_columns = {"tick": tick, "created_at": col("request_time")}
        parcels_df = requests_df.withColumns(
            registration.amounts_as_stored() | time_columns
        )
        inserts_df = inserts(parcels_df, REGISTER, PARCELS, self._tables)
        writes_df = stack([self._writes[PARCELS.name], inserts_df])
        input_names = (
            f"writes {PARCELS.name}",
            f"judged {REGISTER}",
            f"judged {DELETE_PARCEL}",
        )
        return self._judge(PARCELS, writes_df, *input_names, removals=deletes_df)

    def _find_clashes(self) -> bool:
        """Find registrations with a duplicate tracking number, which therefore create no client."""
        duplicates_df = self._registered(PARCELS).filter("reason = 'duplicate_key'")
        return self._pin("clashes", duplicates_df.select(event_tick()))

    def _judge_grants(self) -> None:
        requests_df = self.events[REQUEST_PRIVILEGE]
        timeline = self._over(REQUEST_PRIVILEGE, EMPLOYEES.name)
        callers_df = timeline.look_up(
            requests_df, caller=(self._by_login(), "caller_role")
        )
        self._pin(
            REQUEST_PRIVILEGE, grants.screen_grants(callers_df, col("caller")[2] == 1)
        )
        prior_grants_df = self._earlier_grants
        grants_df = prior_grants_df.unionByName(
            self.accepted(REQUEST_PRIVILEGE).select(*prior_grants_df.columns)
        )
        tenants_df = self._named["tenants"].selectExpr(
            "id AS segment_id", "department_id AS viewer"
        )
        attempts_df = self.events[DELETE_PARCEL].join(tenants_df, "segment_id", "left")
        self._pin("granted", grants.check_temporary_grants(attempts_df, grants_df))

    def _judge_deletes(self) -> None:
        route_lookup = (self._by_id(PARCELS.name), "parcel_id")
        timeline = self._over(DELETE_PARCEL, PARCELS.name)
        attempts_df = timeline.look_up(
            self.judged["granted"], ["event_id"], route=route_lookup
        )
        is_visible = array_contains("route", col("viewer"))
        reason = when(is_visible, col("reason")).otherwise("not_visible")
        validated_df = attempts_df.withColumn("reason", reason).drop("route", "viewer")
        if self._pin("visible", validated_df) or DELETE_PARCEL not in self.judged:
            rate_limited_df = limit_delete_rate(
                self.judged["visible"], Quota(), self._recent_deletes
            )
            self._pin(DELETE_PARCEL, rate_limited_df, is_accepted())

    def _locate_scans(self) -> None:
        """Default each written scan's tenant to its employee's, and add registration scans."""
        employee_lookup = (self._by_id(EMPLOYEES.name), "new.employee_id")
        tenant_id = coalesce("new.rls_segment_id", col("scanner")[0])
        timeline = self._over(f"writes {MOVEMENTS.name}", EMPLOYEES.name)
        writes_df = timeline.look_up(
            self._writes[MOVEMENTS.name], scanner=employee_lookup
        )
        writes_df = writes_df.withColumn(
            "new", col("new").withField("rls_segment_id", tenant_id)
        )
        new_parcels_df = (
            self._registered(PARCELS).filter(is_accepted()).select(event_tick(), "id")
        )
        initial_scans_df = self.accepted(REGISTER).join(
            new_parcels_df.toDF("tick", "parcel_id"), "tick"
        )
        time_columns = {"tick": col("tick") + replay_events.SCAN_TICK}
        initial_scans_df = initial_scans_df.withColumns(
            registration.first_movement() | time_columns
        )
        self._pin(
            "scans",
            stack(
                [
                    writes_df,
                    inserts(initial_scans_df, REGISTER, MOVEMENTS, self._tables),
                ]
            ),
        )

    def _locate_status_requests(self) -> None:
        parcels_df = self.versions[PARCELS.name]
        requests_df = self._over(
            CHANGE_STATUS, PARCELS.name, EMPLOYEES.name, ROUTE_SEGMENTS.name
        ).look_up(
            self.events[CHANGE_STATUS],
            parcel=(
                Index("numbers", parcels_df, ["tracking_number"]),
                "tracking_number",
            ),
            employee=(self._by_login(), "employee_login"),
            leg=(self._by_id(ROUTE_SEGMENTS.name), "segment_id"),
        )
        resolved_columns = {
            "parcel_id": col("parcel")[0],
            "is_leg": col("leg").isNotNull(),
            **_employee_columns(),
        }
        self._pin("status requests", requests_df.withColumns(resolved_columns))

    def _find_lives(self) -> None:
        """Compute the interval from insertion to deletion for each deleted parcel."""
        inserts_and_deletes_df = self.accepted(PARCELS.name).filter(
            col("operation") != UPDATE
        )
        timeline = self._over(f"stored {PARCELS.name}", f"judged {PARCELS.name}")
        intervals_df = timeline.versions(
            self._named[PARCELS.name], inserts_and_deletes_df
        )
        self._pin(
            "lives",
            intervals_df.filter(col("until") < FOREVER).select("id", "since", "until"),
        )

    def _reach_scans(self) -> None:
        """Load the stored scans relevant to this batch, once parcel validation has converged."""
        name = MOVEMENTS.name
        relevant_scans_df = replay_events.reached_scans(
            self._tables[name],
            written=self._writes[name].select("id"),
            deleted=self.judged["lives"].select("id"),
            asked=self.judged["status requests"].select("parcel_id"),
        )
        self._named[name] = stored_df = materialize(relevant_scans_df)
        self._sizes[name] = self._sizes[f"stored {name}"] = stored_df.count()
        self.versions[name] = unchanged(stored_df)
        if name in self.judged:
            self._make_versions(MOVEMENTS)

    def _judge_status_requests(self) -> None:
        timeline = self._over(CHANGE_STATUS, MOVEMENTS.name)
        scans_df = self.versions[MOVEMENTS.name]
        since, until = col("since"), col("until")
        # Group a parcel's requests into runs, split wherever another event type changes its scans.
        start_tick = when(col("action") != CHANGE_STATUS, since)
        boundary_ticks = array_compact(array(start_tick, when(until < FOREVER, until)))
        boundaries_df = scans_df.select(
            "parcel_id", explode(boundary_ticks), lit(FOREVER)
        )
        ranking = replay_events.scan_ranking()
        requests_df = timeline.look_up(
            self.judged["status requests"],
            newest=(
                Index("scans", scans_df, ["parcel_id"], ranking, exact=True),
                "parcel_id",
            ),
            run=(
                Index(
                    "runs", boundaries_df.toDF("id", "since", "until"), ["id"], [since]
                ),
                "parcel_id",
            ),
        )
        resolved_columns = {
            "newest_time": timestamp_add(
                "MICROSECOND", col("newest")[0], timestamp_literal(EPOCH)
            ),
            "newest_status": col("newest")[2].cast("int"),
            "run": coalesce(col("run")[0], lit(0)),
        }
        prevalidated_df = materialize(
            status.screen_status_changes(requests_df.withColumns(resolved_columns))
        )
        validated_df = status.judge_in_turn(
            prevalidated_df, ["parcel_id", "run"], self._sizes[CHANGE_STATUS]
        )
        self._pin(CHANGE_STATUS, validated_df, is_accepted())

    def _find_cascades(self) -> None:
        """Find the ticks at which parcel deletes cascade to their scans."""
        timeline = self._over("judged lives", MOVEMENTS.name)
        scans_df = self.versions[MOVEMENTS.name]
        since, until = col("since"), col("until")
        deleted_parcel_index = Index("lives", self.judged["lives"], ["id"], [until])
        scan_ticks_df = scans_df.select(
            "id", "parcel_id", "until", (since + 1).alias("tick")
        )
        candidates_df = timeline.look_up(
            scan_ticks_df, ["id", "tick"], end=(deleted_parcel_index, "parcel_id")
        )
        delete_tick = col("end")[0]
        self._pin(
            "cascades",
            candidates_df.filter(delete_tick <= until).select(
                "id", delete_tick.alias("tick")
            ),
        )

    def _judge_movements(self) -> bool:
        self._at_once(self._judge_status_requests, self._find_cascades)
        status_changes_df = self.accepted(CHANGE_STATUS).withColumnRenamed(
            "request_time", "event_timestamp"
        )
        inserts_df = inserts(status_changes_df, CHANGE_STATUS, MOVEMENTS, self._tables)
        writes_df = stack([self.judged["scans"], inserts_df])
        input_names = (
            f"judged {name}" for name in ("scans", CHANGE_STATUS, "cascades")
        )
        return self._judge(
            MOVEMENTS, writes_df, *input_names, removals=self.judged["cascades"]
        )


def _employee_columns() -> dict[str, Column]:
    return {"employee_id": col("employee")[0], "rls_segment_id": col("employee")[1]}


def _columns_missing_from_feed(spec: TableSpec, df: DataFrame) -> list[str]:
    """Return the columns missing from the change feed's row images, such as an employee's roles."""
    image_schemas = [
        ROW_CHANGES[column].type for column in IMAGE_COLUMNS.get(spec.name, ())
    ]
    return [
        name
        for name in df.columns
        if any(name not in schema.names for schema in image_schemas)
    ]
