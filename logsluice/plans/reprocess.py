"""A versioned message table that reprocesses only the aliases whose configuration changed."""

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from logsluice.config.aliases import (
    AliasSpec,
    AliasSpecEdit,
    Specs,
    validate_specs,
    get_latest_edits,
)
from logsluice.operators.parsing import MESSAGE_FIELDS, messages_of, parse_lines
from logsluice.operators.routing import broadcast_alias_table
from logsluice.sinks.tables import BY_ALIAS, PartitionedTable
from logsluice.sources.tables import create_literal_table

_MESSAGE_SCHEMA = (
    f"session_alias string, file_name string, line_pos bigint, {MESSAGE_FIELDS}"
)
_MANIFEST_SCHEMA = (
    "session_alias string, revision bigint, spec_digest string, edit_no bigint"
)


class _ActiveManifest(NamedTuple):
    session_alias: str
    revision: int
    spec_digest: str
    edit_no: int | None


class VersionedMessageTable:
    """Messages partitioned by revision and alias, with a manifest of each alias's active revision.

    An update writes only the aliases whose spec changed, then commits a new manifest. Updates are
    therefore atomic for readers, and the files of unchanged aliases are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._messages = PartitionedTable(
            spark, f"{path}/data", _MESSAGE_SCHEMA, "revision", BY_ALIAS
        )
        self._manifests = PartitionedTable(
            spark, f"{path}/manifest", _MANIFEST_SCHEMA, "version"
        )

    def load(self, lines: DataFrame, specs: Specs) -> None:
        """Run a full refresh of all aliases."""
        self._revise(lines, {}, {spec: None for spec in validate_specs(specs)})

    def apply_edits(self, lines: DataFrame, edits: Iterable[AliasSpecEdit]) -> None:
        """Upsert or delete the edited aliases. Edits that are already applied are no-ops."""
        latest_edits = get_latest_edits(edits).values()
        new_specs = {edit.spec: edit.edit_no for edit in latest_edits if edit.spec}
        if new_specs:
            validate_specs(new_specs)
        removed_aliases = {edit.alias for edit in latest_edits if edit.spec is None}
        manifest = {
            name: entry
            for name, entry in self._manifest().items()
            if name not in removed_aliases
        }
        self._revise(lines, manifest, new_specs)

    def read(self) -> DataFrame:
        """Return the messages of each alias's active revision with the associated ``edit_no``."""
        active_partitions = [
            f"{entry.revision}/{name}" for name, entry in self._manifest().items()
        ]
        is_active = concat_ws("/", "revision", "session_alias").isin(active_partitions)
        edits = broadcast_alias_table(
            self._manifests.latest().select("session_alias", "edit_no")
        )
        return (
            self._messages.read()
            .filter(is_active)
            .drop("revision")
            .join(edits, "session_alias")
        )

    def _revise(
        self,
        lines: DataFrame,
        manifest: dict[str, _ActiveManifest],
        specs: dict[AliasSpec, int | None],
    ) -> None:
        revision = self._messages.next_number()
        changed_specs = []
        for spec, edit_no in specs.items():
            digest = hashlib.sha256(repr(spec).encode()).hexdigest()
            old_entry = manifest.get(spec.name)
            if old_entry and old_entry.spec_digest == digest:
                manifest[spec.name] = old_entry._replace(edit_no=edit_no)
            else:
                manifest[spec.name] = _ActiveManifest(
                    spec.name, revision, digest, edit_no
                )
                changed_specs.append(spec)
        if changed_specs:
            self._messages.add(
                revision, messages_of(parse_lines(lines, tuple(changed_specs)))
            )
        if manifest != self._manifest():
            manifest_df = create_literal_table(
                self.spark, manifest.values(), _MANIFEST_SCHEMA
            )
            self._manifests.add(self._manifests.next_number(), manifest_df)

    def _manifest(self) -> dict[str, _ActiveManifest]:
        return {
            row.session_alias: _ActiveManifest(*row)
            for row in self._manifests.latest().collect()
        }
