"""Warehouse storage layout and catalog registration."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom.funnel.models import LAYERS, LEADS_TABLE, STAGING_VIEWS, FunnelModels
from leadloom.sources import catalog, files
from leadloom.sources.schemas import CRM_COLUMNS, SCHEMAS
from leadloom.sources.tables import (
    AppendedTable,
    HistoryTable,
    ReplacedTable,
    SnapshotTable,
)

STORED_LAYERS = ("intermediate", "marts")
# A change to any of these columns creates a new version in the corresponding history table.
TRACKED_DEAL_COLUMNS = (
    "deal_stage",
    "close_date",
    "close_value",
    "is_open",
    "sales_agent",
    "account",
)
TRACKED_MATCH_COLUMNS = (
    "account",
    "match_type",
    "match_strategy",
    "match_confidence",
    "match_confidence_band",
)


@dataclass(frozen=True)
class Schemas:
    """Catalog schema name for each layer, in publish order."""

    bronze: str = "bronze_raw"
    staging: str = "silver_staging"
    intermediate: str = "silver_intermediate"
    marts: str = "gold"
    history: str = "silver_history"
    observability: str = "observability"


class Warehouse:
    """Warehouse tables stored at `<root>/<layer>/<table>`. Each table is created on first write.

    `history_buckets` sets or changes the bucket count of the history tables; see `HistoryTable`.
    """

    def __init__(
        self, spark: SparkSession, root: str, history_buckets: int | None = None
    ):
        self.spark = spark
        self.root = root
        self.crm = {
            name: ReplacedTable(spark, f"{root}/bronze/{name}") for name in CRM_COLUMNS
        }
        self.leads = AppendedTable(
            spark, f"{root}/bronze/{LEADS_TABLE}", numbered_by="load_run"
        )
        self.models = {
            name: ReplacedTable(spark, f"{root}/{layer}/{name}")
            for layer in STORED_LAYERS
            for name in LAYERS[layer]
        }
        self.opportunity_history = HistoryTable(
            spark,
            f"{root}/history/opportunities",
            "opportunity_id",
            TRACKED_DEAL_COLUMNS,
            history_buckets,
        )
        self.resolution_history = HistoryTable(
            spark,
            f"{root}/history/lead_resolution",
            "lead_id",
            TRACKED_MATCH_COLUMNS,
            history_buckets,
        )
        snapshot_path = self.models["resolved_lead_accounts"].path
        self.models["resolved_lead_accounts"] = SnapshotTable(
            spark, snapshot_path, self.resolution_history
        )
        self.ingestion_audit = AppendedTable(
            spark, f"{root}/observability/ingestion_audit", SCHEMAS["ingestion_audit"]
        )
        self.quality_audit = AppendedTable(spark, f"{root}/observability/quality_audit")
        self._schema_names = f"{root}/catalog/schemas.json"

    def bronze(self) -> dict[str, DataFrame]:
        return {
            LEADS_TABLE: self.leads.read(),
            **{name: table.read() for name, table in self.crm.items()},
        }

    def read(self, model: str) -> DataFrame:
        """Read a model as persisted by the latest build."""
        return self.models[model].read()

    def from_bronze(self, today: date) -> FunnelModels:
        """Return all models, recomputed from the Bronze tables."""
        return FunnelModels(self.bronze(), today)

    def as_built(self, today: date) -> FunnelModels:
        """Return all models as persisted by the latest build."""
        models = self.from_bronze(today)
        for name, table in self.models.items():
            setattr(models, name, table.read())
        return models

    def use_schemas(self, schemas: Schemas) -> None:
        """Persist the schema names so that every later job writing to the warehouse keeps the catalog in sync."""
        files.write_text(
            self.spark, self._schema_names, json.dumps(asdict(schemas), indent=2)
        )

    def schemas(self) -> Schemas | None:
        if not files.exists(self.spark, self._schema_names):
            return None
        return Schemas(**json.loads(files.read_text(self.spark, self._schema_names)))

    def publish(self, *layers: str) -> list[tuple[str, str]]:
        """Publish the given layers (all by default) to the catalog and return their (schema, name) pairs.

        Tables that were never written are skipped. This is a no-op until `use_schemas` has been called.
        """
        schemas, published = self.schemas(), []
        for layer, schema in asdict(schemas).items() if schemas else ():
            if layer in layers or not layers:
                catalog.create_schema(
                    self.spark,
                    schema,
                    files.qualify_path(self.spark, f"{self.root}/catalog/{layer}"),
                )
                for name, publish_as in self._publishers(layer, schemas).items():
                    publish_as(catalog.quote_identifier(schema, name))
                    published.append((schema, name))
        return published

    def _publishers(
        self, layer: str, schemas: Schemas
    ) -> dict[str, Callable[[str], None]]:
        bronze = {**self.crm, LEADS_TABLE: self.leads}
        if layer == "staging":
            views = {
                name: f"select {', '.join(columns)} from {catalog.quote_identifier(schemas.bronze, source)}"
                for name, (source, columns) in STAGING_VIEWS.items()
                if bronze[source].exists()
            }
            return {
                name: partial(catalog.publish_view, self.spark, statement=view)
                for name, view in views.items()
            }
        tables = {
            "bronze": bronze,
            **{
                layer_name: {name: self.models[name] for name in LAYERS[layer_name]}
                for layer_name in STORED_LAYERS
            },
            "history": {
                "opportunity_history_snapshot": self.opportunity_history,
                "lead_resolution_snapshot": self.resolution_history,
            },
            "observability": {
                "ingestion_audit": self.ingestion_audit,
                "quality_audit": self.quality_audit,
            },
        }
        return {
            name: table.publish
            for name, table in tables[layer].items()
            if table.exists()
        }
