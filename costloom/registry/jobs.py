"""The persistent model registry."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from costloom.operators.joins import join_group_summary
from costloom.operators.projection import empty_dataframe
from costloom.registry import ledger, versions
from costloom.registry.approvals import process_approvals
from costloom.registry.gate import DEFAULT_GATE, RUN_ID, PromotionGate
from costloom.registry.ledger import APPROVAL_ID, CANDIDATE
from costloom.registry.runs import with_served_interface
from costloom.registry.versions import NEW_ROLE, NEW_VERSION
from costloom.schemas import SERIES, TABLE_SCHEMAS
from costloom.sources.store import StoredTable


class Registry:
    """A model registry stored as three tables in a folder: ``versions``, ``ledger``, ``aliases``.

    The first two are append-only and are always written before the aliases. Alias updates missed
    because of an interruption are applied by the next call, and no update is applied twice.
    """

    def __init__(
        self, deployments: DataFrame, folder: str, gate: PromotionGate = DEFAULT_GATE
    ) -> None:
        """Open the registry, initializing any missing champion to the series' deployed version."""
        spark = deployments.sparkSession
        self.deployments = deployments
        self.folder = folder
        self.gate = gate
        self.versions = StoredTable(spark, f"{folder}/versions", keys=[RUN_ID])
        self.ledger = StoredTable(spark, f"{folder}/ledger", keys=[RUN_ID, APPROVAL_ID])
        self.aliases = StoredTable(spark, f"{folder}/aliases", keys=[SERIES])

        initial_aliases = ledger.build_initial_aliases(deployments)
        if self.aliases.exists():
            stored_aliases = self.aliases.read()
            challenger_columns = ("challenger_version", "challenger_role")
            initial_aliases = (
                initial_aliases.drop(*challenger_columns)
                .join(
                    stored_aliases.dropna(subset=ledger.CHAMPION), SERIES, "left_anti"
                )
                .join(
                    stored_aliases.select(SERIES, *challenger_columns), SERIES, "left"
                )
                .select(*stored_aliases.columns)
            )
        self.aliases.upsert(initial_aliases)

    def register(self, runs: DataFrame) -> DataFrame:
        """Assign versions to approved runs and make each series' latest version its challenger.

        Returns all registered versions. Champions are left unchanged.
        """
        used_versions = versions.get_versions_in_use(runs, self.deployments)
        if self.versions.exists():
            used_versions = used_versions.union(
                self.versions.read().select(SERIES, NEW_VERSION)
            )
        pending_runs = self.versions.unseen(
            versions.get_unversioned_runs(runs, self.gate)
        )
        self.versions.append(versions.assign_versions(pending_runs, used_versions))

        registered = self.versions.read()
        latest_versions = registered.groupBy(SERIES).agg(
            F.max(NEW_VERSION).alias("newest")
        )
        registered = join_group_summary(registered, latest_versions, [SERIES]).select(
            RUN_ID,
            SERIES,
            NEW_VERSION,
            (col(NEW_VERSION) == col("newest")).alias("is_challenger"),
            "lifecycle_role",
        )
        self._name_challengers(
            self._not_entered(registered.filter("is_challenger"), RUN_ID)
        )
        return registered

    def with_versions(self, runs: DataFrame) -> DataFrame:
        """Fill in missing candidate versions with those assigned by :meth:`register`."""
        version = coalesce(CANDIDATE, col(NEW_VERSION).cast("string"))
        joined = runs.join(
            self.versions.read().select(RUN_ID, NEW_VERSION), RUN_ID, "left"
        )
        return joined.withColumn(CANDIDATE, version).select(*runs.columns)

    def decide(self, runs: DataFrame) -> DataFrame:
        """Record decisions for versioned runs not yet in the ledger and return the new entries."""
        pending_runs = with_served_interface(
            self._not_entered(runs, RUN_ID), self.deployments
        )
        return self.ledger.append(
            ledger.decide(pending_runs, self._current_aliases(), self.gate)
        )

    def apply(self, entries: DataFrame) -> None:
        """Upsert the aliases of the series affected by a batch of ledger entries."""
        self.aliases.upsert(ledger.compute_alias_updates(self.aliases.read(), entries))

    def promote(self, runs: DataFrame) -> DataFrame:
        """Record and apply promotion decisions for the runs and return the new ledger entries."""
        entries = self.decide(runs)
        self.apply(entries)
        return entries

    def approve(self, approvals: DataFrame) -> DataFrame:
        """Record and apply approvals not yet in the ledger and return the new entries."""
        if not self.ledger.exists():
            self.decide(
                empty_dataframe(approvals.sparkSession, TABLE_SCHEMAS["model_runs"])
            )
        pending_approvals = self._not_entered(approvals, APPROVAL_ID)
        decisions = process_approvals(
            pending_approvals, self.ledger.read(), self._current_aliases()
        )
        entries = self.ledger.append(decisions)
        self.apply(entries)
        return entries

    def _not_entered(self, df: DataFrame, key: str) -> DataFrame:
        return replace(self.ledger, keys=[key]).unseen(df)

    def _current_aliases(self) -> DataFrame:
        """Return the aliases after applying any ledger entries missed due to an interruption."""
        if self.ledger.exists():
            pending_updates = ledger.compute_alias_updates(
                self.aliases.read(), self.ledger.read()
            )
            if not pending_updates.isEmpty():
                self.aliases.upsert(pending_updates)
        return self.aliases.read()

    def _name_challengers(self, challengers: DataFrame) -> None:
        aliases = self.aliases.read()
        version = col(NEW_VERSION).cast("string")
        self.aliases.upsert(
            challengers.join(aliases, SERIES, "left")
            .withColumns(
                {"challenger_version": version, "challenger_role": lit(NEW_ROLE)}
            )
            .fillna(0, ["promotions", ledger.ENTRY_NUMBER])
            .select(*aliases.columns)
        )
