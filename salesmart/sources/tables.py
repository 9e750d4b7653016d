"""The warehouse store: Parquet tables laid out by the schema registry.

A ``Warehouse`` is a root folder holding the normalized store (``nds``),
the star schema (``dds``) and the audit log (``audit``). Tables are only
ever appended to; updates of the original design are kept as append-only
ledgers (see ``salesmart.plans.transfer``).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import mark_transferred
from salesmart.schemas import TABLES, TableSpec


#: The ingest run that stored a sale; the folder its row lies in.
LOAD = T.StructField("load", T.LongType())


class SchemaMismatch(ValueError):
    """An append whose columns do not match the declared table."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{self.spec(name).layer}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(self.spec(name).schema).parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def create_tables(self, names: list[str] | None = None) -> list[str]:
        """Create every missing table, empty, with its declared schema."""
        created = []
        for name in names or list(TABLES):
            if not self.exists(name):
                empty = self.spark.createDataFrame([], self.spec(name).schema)
                empty.coalesce(1).write.mode("append").parquet(self.path(name))
                created.append(name)
        return created

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name, with its declared schema. A table
        that was never written reads as empty."""
        return self._stored(name).select(*self.spec(name).columns)

    def _stored(self, name: str) -> DataFrame:
        """A stored table; one that is kept by load also has the column ``load``."""
        schema = T.StructType([*self.spec(name).schema.fields, *([LOAD] if self.spec(name).by_load else [])])
        try:
            reader = self.spark.read.schema(schema)
            if not self.spec(name).by_load:  # writers may have folders of their own
                reader = reader.option("recursiveFileLookup", True)
            return reader.parquet(self.path(name))
        except AnalysisException:
            # with a condition that never holds, Spark knows that it is empty and leaves out joins with it
            return self.spark.createDataFrame([], schema).where(F.lit(False))

    def open_rows(self, name: str) -> DataFrame:
        """The rows of a table kept by load, with their ``load``, without the
        loads whose sales are all transferred. Their folders are not read."""
        closed = [r.load for r in self.table("closed_loads").distinct().collect()]
        return self._stored(name).where(~F.col("load").isin(closed)) if closed else self._stored(name)

    def tables(self, names: list[str]) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    def query(self, sql: str, names: list[str] | None = None) -> DataFrame:
        """Rows of a SQL query over the stored tables, each visible as a
        temporary view under its table name. ``Sales`` shows the transfer
        flags as the ledger has them."""
        for name in names or list(TABLES):
            if self.exists(name):
                rows = self.table(name)
                if name == "Sales":
                    rows = mark_transferred(rows, self.table("transferred"))
                rows.createOrReplaceTempView(name)
        return self.spark.sql(sql)

    def conform(self, name: str, rows: DataFrame) -> DataFrame:
        """Bind ``rows`` to the declared columns by name and cast them to the
        declared types; a missing or an extra column is an error. Rows of a
        table kept by load may also have the column ``load``."""
        spec = self.spec(name)
        load = [F.col("load").cast("long")] if spec.by_load and "load" in rows.columns else []
        have, want = set(rows.columns) - ({"load"} if load else set()), set(spec.columns)
        if have != want:
            raise SchemaMismatch(
                f"{name}: missing {sorted(want - have)}, unexpected {sorted(have - want)}"
            )
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields], *load)

    def claim_writer(self, least: int) -> int:
        """The first number from ``least`` on that no other writer has, in this
        or another process. A number is taken by creating its file, which the
        file system lets only one writer do (object stores may not)."""
        jvm, folder = self.spark._jvm, f"{self.root}/audit/writers"
        fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
        while True:
            path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{least}")
            try:
                # Hadoop's local file system looks and creates in two steps
                local = fs.getUri().getScheme() == "file"
                if jvm.java.io.File(path.toUri().getPath()).createNewFile() if local else fs.createNewFile(path):
                    return least
            except Py4JJavaError:
                if not fs.exists(path):
                    raise
            least += 1

    def append(self, name: str, rows: DataFrame, writer: int | None = None) -> None:
        """Append rows to a table; existing rows are never rewritten. Writers
        that append at the same time each need a number: the end of one write
        clears the unfinished files of others in its folder."""
        rows = self.conform(name, rows)
        if self.spec(name).by_load:
            rows = rows if "load" in rows.columns else rows.withColumn("load", F.lit(0).cast("long"))
            rows.write.mode("append").partitionBy("load").parquet(self.path(name))
        else:
            rows.write.mode("append").parquet(self.path(name) + ("" if writer is None else f"/writer-{writer}"))


class JdbcStore:
    """The same table interface over an external database through JDBC.

    Reads are split into ``partitions`` ranges of the table's key so that
    executors read in parallel; appends bind by name like ``Warehouse``.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.partitions = partitions

    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def table(self, name: str) -> DataFrame:
        spec = self.spec(name)
        key = spec.key[0]
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b", properties=self.properties
        ).first()
        if bounds is None or bounds["lo"] is None or spec.schema[key].dataType.typeName() not in ("long", "integer"):
            df = self.spark.read.jdbc(self.url, name, properties=self.properties)
        else:
            df = self.spark.read.jdbc(
                self.url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                numPartitions=self.partitions, properties=self.properties,
            )
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])

    def tables(self, names: list[str]) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    def open_rows(self, name: str) -> DataFrame:
        """All rows, as one load: a database table has no folders to leave out."""
        return self.table(name).withColumn("load", F.lit(0).cast("long"))

    def claim_writer(self, least: int) -> int:
        """A database log has one writer at a time."""
        return least

    def append(self, name: str, rows: DataFrame, writer: int | None = None) -> None:
        Warehouse.conform(self, name, rows).drop(*(["load"] if self.spec(name).by_load else [])).write.jdbc(self.url, name, mode="append", properties=self.properties)
