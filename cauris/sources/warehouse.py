"""Warehouse root directory, where the jobs store all their tables as NAMESPACE/TABLE."""

import json

from pyspark.sql import DataFrame, SparkSession

from cauris import settings
from cauris.session import apply_required_config
from cauris.sources.drafts import StagedDirectory
from cauris.sources.folders import Folder
from cauris.sources.inputs import read_input_table
from cauris.sources.scratch import new_scratch_path
from cauris.sources.tables import StoredTable

VIEW, TABLE = "view", "table"

_VIEWS_DIR = "views"


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view in this session and return it."""
    df.createOrReplaceTempView(name)
    return df


class Warehouse:
    """Stored tables in four namespaces, and the definitions of the views over them.

    `raw` holds data as loaded, `current` the tables maintained by merges and streams, `marts` the
    published models and `audit` the rejected records and check results. Without a `root`, a new
    warehouse is created in the cluster's shared checkpoint directory, which suits a trial run.

    Any session can access the models by name through `model` or `attach`. If `spark.cauris.database`
    is set, they are also kept in sync in that catalog database for SQL-only clients.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        apply_required_config(spark)
        self.spark = spark
        self.root = StagedDirectory(spark, root or new_scratch_path(spark, "warehouse"))

    def table(self, qualified_name: str) -> StoredTable:
        """Return a table by name, e.g. "raw.transferts". Its first write also creates the namespace."""
        namespace, name = qualified_name.split(".")

        def refresh_views(table: StoredTable) -> None:
            if namespace == "marts" and settings.database(self.spark):
                self._define_in_catalog(name, table.as_sql())
            if qualified_name in self._definitions()["sources"].values():
                self._announce_views()

        return StoredTable(
            self.spark, f"{self.root.path}/{namespace}/{name}", refresh_views
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is stored alongside the tables it writes."""
        return f"{self.root.path}/checkpoints/{stream_name}"

    def publish_model(
        self, df: DataFrame, name: str, kind: str = TABLE, **layout
    ) -> DataFrame:
        """Publish a model as a temporary view or as a fully overwritten table, and return it.

        Either way, it can then be queried by name with SQL in this session. Tables accept the
        `layout` options of `StoredTable.replace`.
        """
        if kind not in (VIEW, TABLE):
            raise ValueError(f"a model is a {VIEW} or a {TABLE}, not {kind!r}")
        if kind == TABLE:
            table = self.table(f"marts.{name}")
            df = table.written(table.replace(df, **layout))
        return register_temp_view(df, name)

    def publish_views(
        self, views: dict[str, str], sources: dict[str, str], data_dir: str
    ) -> None:
        """Persist views that outlive the session and always reflect their sources' current data.

        Each view is a query that references sources and earlier views as `{name}` placeholders.
        `sources` maps each input table to the stored table that backs it. Until that table exists,
        the one in the data directory is read instead.
        """
        definitions = dict(
            views=views, sources=sources, data_dir=Folder(self.spark, data_dir).uri
        )
        if definitions != self._definitions():
            with self.root.drafting() as staging_dir:
                self.root.write_text(
                    f"{staging_dir}/_STATE", json.dumps(definitions, indent=2)
                )
                self.root.publish(staging_dir, _VIEWS_DIR, replacing=True)
        self._announce_views()

    def model(self, name: str) -> DataFrame:
        """Return the current contents of a published view or table."""
        if name in self._definitions()["views"]:
            return self._views()[name]
        return self.table(f"marts.{name}").read()

    def attach(self) -> None:
        """Register every published view and table as a temporary view in this session."""
        tables = (self.table(f"marts.{name}") for name in self.root.names("marts"))
        models = self._views() | {
            table.name: table.read() for table in tables if table.exists()
        }
        for name, df in models.items():
            register_temp_view(df, name)

    def _definitions(self) -> dict:
        if not self.root.has(f"{_VIEWS_DIR}/_STATE"):
            return dict(views={}, sources={})
        return json.loads(self.root.read_text(f"{_VIEWS_DIR}/_STATE"))

    def _stored_source(self, name: str, definitions: dict) -> StoredTable | None:
        warehouse_table = self.table(definitions["sources"][name])
        fallback_table = StoredTable(
            self.spark, f"{definitions['data_dir']}/raw/{name}"
        )
        return next(
            (table for table in (warehouse_table, fallback_table) if table.exists()),
            None,
        )

    def _views(self) -> dict[str, DataFrame]:
        definitions, relations = self._definitions(), {}
        for name in definitions["sources"]:
            table = self._stored_source(name, definitions)
            data_dir = definitions["data_dir"]
            relations[name] = (
                table.read() if table else read_input_table(self.spark, data_dir, name)
            )
        for name, query in definitions["views"].items():
            relations[name] = self.spark.sql(query, **relations)
        return {name: relations[name] for name in definitions["views"]}

    def _announce_views(self) -> None:
        for name, df in self._views().items():
            register_temp_view(df, name)
        if database := settings.database(self.spark):
            definitions, relations = self._definitions(), {}
            for name in definitions["sources"]:
                table = self._stored_source(name, definitions)
                parquet_path = f"{definitions['data_dir']}/{name}.parquet".replace(
                    "`", "``"
                )
                relations[name] = (
                    f"({table.as_sql()})" if table else f"parquet.`{parquet_path}`"
                )
            for name, query in definitions["views"].items():
                self._define_in_catalog(name, query.format(**relations))
                relations[name] = f"{database}.`{name}`"

    def _define_in_catalog(self, name: str, query: str) -> None:
        database = settings.database(self.spark)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.`{name}` AS {query}")
