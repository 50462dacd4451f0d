"""Warehouse storage: where the star schema's tables live.

Three back ends share one small interface (``read``, ``append``, ``overwrite``,
``create``):

* :class:`ParquetWarehouse` keeps each table as a Parquet folder under a root.
  A table may also have a read-only *base* folder (for instance the stored
  warehouse a job starts from); appends go to the root, reads see both, so a
  large stored fact table is never copied.
* :class:`CatalogWarehouse` uses Spark catalog tables (``saveAsTable``).
* :class:`JdbcWarehouse` uses a relational database through Spark's JDBC
  reader and writer.

In Parquet folders and databases an append is seen whole or not at all, so a load
that was cut off can simply be run again.  Catalog tables stored as Parquet lack that
guarantee: a cut-off append may leave some of its files.

Every read passes the declared schema, so no inference runs and column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricestar.config import scratch_dir
from pricestar.model import DATE_DIM, FOOD_PRICE_STAR, VIEW_COLUMNS, StarSpec

#: Facts are stored and looked up by blocks of this many consecutive date ids.
DATE_BLOCK_IDS = 32
DATE_BLOCK = "date_block"
DATE_ID = DATE_DIM.surrogate_key
FLAT_VIEW = "food_prices_view"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's columns by name, in order, cast to the declared types.

    Columns the batch does not carry are written as nulls, as an INSERT that
    omits them would store their default.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Warehouse:
    """Common behaviour of the storage back ends."""

    def __init__(self, spark: SparkSession, star: StarSpec = FOOD_PRICE_STAR):
        self.spark = spark
        self.star = star
        self.schemas = star.schemas()
        self.keys = {d.table: d.surrogate_key for d in star.dimensions} | {star.fact_table: star.fact_key}

    def read(self, table: str) -> DataFrame:
        raise NotImplementedError

    def _write(self, table: str, df: DataFrame, mode: str, last_id: int | None = None) -> None:
        raise NotImplementedError

    def exists(self, table: str) -> bool:
        raise NotImplementedError

    def last_id(self, table: str) -> int:
        """The largest surrogate key of a table, 0 when it is empty."""
        return self.read(table).agg(F.max(self.keys[table])).first()[0] or 0

    def facts_in_blocks(self, blocks: Sequence[int]) -> DataFrame:
        """The facts whose date ids may lie in the given blocks; the rest isn't read where storage allows."""
        return date_range(self.read(self.star.fact_table), blocks)

    def append(self, table: str, df: DataFrame, last_id: int | None = None) -> None:
        """Append rows by column name; missing columns are stored as null.

        ``last_id`` is the largest surrogate key among the rows, if the caller knows it.
        """
        self._write(table, conform(df, self.schemas[table]), "append", last_id)

    def overwrite(self, table: str, df: DataFrame, last_id: int | None = None) -> None:
        """Replace a table's rows.

        The new rows are checkpointed first, so a table may be rewritten from
        its own contents.  Where storage keeps it, ``last_id`` is the surrogate key after which new ones begin.
        """
        self._write(table, conform(df, self.schemas[table]).checkpoint(eager=True), "overwrite", last_id)

    def prepare_appends(self, table: str, df: DataFrame, part: str) -> tuple[dict[int, int], Callable[[int, int], None]]:
        """Write rows down in one job, so that those of each value of ``part``, a whole number, can be appended on their own.

        Returns the number of rows per value, and a function that appends the rows of one value and is told the
        largest surrogate key among them.
        """
        path, schema = scratch_dir(self.spark, "waiting-rows"), T.StructType([*self.schemas[table], df.schema[part]])
        conform(df, schema).write.partitionBy(part).parquet(path)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows_per_part(rows, part), lambda value, last_id: self.append(table, rows.where(F.col(part) == value), last_id)

    def create(self, tables: list[str] | None = None) -> None:
        """Create empty tables that do not exist yet."""
        for table in tables or list(self.schemas):
            if not self.exists(table):
                self._write(table, self.spark.createDataFrame([], self.schemas[table]), "append", 0)


def rows_per_part(rows: DataFrame, part: str) -> dict[int, int]:
    return {r[0]: r[1] for r in rows.groupBy(part).agg(F.count(F.lit(1))).collect()}


def date_range(facts: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Facts from the first to the last of the blocks, as a range that scans can skip row groups by."""
    if not blocks:
        return facts.where(F.lit(False))
    return facts.where(F.col(DATE_ID).between(min(blocks) * DATE_BLOCK_IDS, (max(blocks) + 1) * DATE_BLOCK_IDS - 1))


class StoredLoad(NamedTuple):
    """One finished write to a Parquet table, as its folder name tells it."""

    folder: str
    number: int
    replaces: bool
    last_id: int | None


class ParquetWarehouse(Warehouse):
    """Tables as Parquet folders under ``root``, optionally over read-only base folders.

    Every write gets a folder of its own, ``load=<number>-<add or all>-<last id>-<random>``.
    It counts from the moment Spark marks it as finished, so readers never see half
    a load, and what a cut-off load left behind is ignored for good.  An ``all`` folder
    replaces everything before it, the base included.  Facts are also split by blocks
    of date ids, and a load reads only the blocks that its batch touches.  ``new=True``
    states that ``root`` was just chosen and holds nothing yet.
    """

    def __init__(self, spark: SparkSession, root: str, star: StarSpec = FOOD_PRICE_STAR,
                 base: dict[str, str] | None = None, new: bool = False):
        super().__init__(spark, star)
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._base_last_id: dict[str, int] = {}
        self._finished: dict[str, set[str]] = {t: set() for t in self.schemas}
        if not new:
            for table in self.schemas:
                self._loads(table)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _loads(self, table: str) -> list[StoredLoad]:
        """The finished loads that make up a table, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        finished = self._finished[table]
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            name = status.getPath().getName()
            if name.startswith("load=") and name not in finished:
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    finished.add(name)
        loads = []
        for name in finished:
            number, kind, last_id, _ = name.removeprefix("load=").split("-")
            loads.append(StoredLoad(name, int(number), kind == "all", int(last_id) if last_id != "unknown" else None))
        loads.sort(key=lambda load: load.number)
        newest_whole = max((i for i, load in enumerate(loads) if load.replaces), default=0)
        return loads[newest_whole:]

    def _has_base(self, table: str, loads: list[StoredLoad]) -> bool:
        return table in self.base and not (loads and loads[0].replaces)

    def exists(self, table: str) -> bool:
        return table in self.base or bool(self._loads(table))

    def _read_base(self, table: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(self.base[table])

    def _read_loads(self, table: str, loads: list[StoredLoad]) -> DataFrame:
        schema = self.schemas[table]
        if table == self.star.fact_table:
            schema = T.StructType([*schema.fields, T.StructField(DATE_BLOCK, T.LongType())])
        return (self.spark.read.schema(schema).option("basePath", self.path(table))
                .parquet(*[f"{self.path(table)}/{load.folder}" for load in loads]))

    def _combined(self, table: str, base_rows, load_rows) -> DataFrame:
        """The table's rows, with one filter on its base and another on its loads."""
        loads, parts = self._loads(table), []
        if self._has_base(table, loads):
            parts.append(base_rows(self._read_base(table)))
        if loads:
            parts.append(load_rows(self._read_loads(table, loads)).select(*self.schemas[table].names))
        if not parts:
            raise FileNotFoundError(f"table {table} does not exist under {self.root}")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self, table: str) -> DataFrame:
        return self._combined(table, lambda rows: rows, lambda rows: rows)

    def facts_in_blocks(self, blocks: Sequence[int]) -> DataFrame:
        return self._combined(self.star.fact_table, lambda rows: date_range(rows, blocks),
                              lambda rows: rows.where(F.col(DATE_BLOCK).isin(list(blocks))))

    def last_id(self, table: str) -> int:
        """The largest surrogate key, from the names of the loads; a base is read once for it."""
        loads, key = self._loads(table), self.keys[table]
        ids = [load.last_id for load in loads if load.last_id is not None]
        unnamed = [load for load in loads if load.last_id is None]
        if unnamed:
            ids.append(self._read_loads(table, unnamed).agg(F.max(key)).first()[0] or 0)
        if self._has_base(table, loads):
            if table not in self._base_last_id:
                self._base_last_id[table] = self._read_base(table).agg(F.max(key)).first()[0] or 0
            ids.append(self._base_last_id[table])
        return max(ids, default=0)

    def overwrite(self, table: str, df: DataFrame, last_id: int | None = None) -> None:
        """Replace a table's rows.  The old ones stay in their folders, so they can be read meanwhile."""
        self._write(table, conform(df, self.schemas[table]), "overwrite", last_id)

    def _load_name(self, number: int, mode: str, last_id: int | None) -> str:
        return (f"load={number:06d}-{'all' if mode == 'overwrite' else 'add'}-"
                f"{'unknown' if last_id is None else last_id}-{uuid.uuid4().hex[:12]}")

    def _next_number(self, table: str) -> int:
        return max((load.number for load in self._loads(table)), default=0) + 1

    def _write_parts(self, table: str, df: DataFrame, path: str, *parts: str) -> None:
        """Write a table's rows under ``path``, split by ``parts`` and facts by blocks of date ids as well."""
        if table == self.star.fact_table:
            df, parts = df.withColumn(DATE_BLOCK, F.floor(F.col(DATE_ID) / DATE_BLOCK_IDS)), (*parts, DATE_BLOCK)
            # Rebalancing gives each block few files and still splits a block that holds most rows.
            df = df.hint("rebalance", *[F.col(part) for part in parts])
        writer = df.write.partitionBy(*parts) if parts else df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)

    def _write(self, table: str, df: DataFrame, mode: str, last_id: int | None = None) -> None:
        name = self._load_name(self._next_number(table), mode, last_id)
        self._write_parts(table, df, f"{self.path(table)}/{name}")

    def prepare_appends(self, table: str, df: DataFrame, part: str) -> tuple[dict[int, int], Callable[[int, int], None]]:
        """As for any warehouse; here an append only renames the folder of its rows, so many of them take little time."""
        waiting = f"{self.path(table)}/_waiting-{uuid.uuid4().hex[:12]}"
        self._write_parts(table, conform(df, T.StructType([*self.schemas[table], df.schema[part]])), waiting, part)
        rows = self.spark.read.schema(T.StructType([df.schema[part]])).parquet(waiting)
        path, numbers = self.spark._jvm.org.apache.hadoop.fs.Path, count(self._next_number(table))
        fs = path(waiting).getFileSystem(self.spark._jsc.hadoopConfiguration())

        def append(value: int, last_id: int) -> None:
            target = path(f"{self.path(table)}/{self._load_name(next(numbers), 'append', last_id)}")
            if not fs.rename(path(f"{waiting}/{part}={value}"), target):
                raise OSError(f"could not append to {table}")
            # The rows count from here on.
            fs.create(path(target, "_SUCCESS")).close()

        return rows_per_part(rows, part), append


class CatalogWarehouse(Warehouse):
    """Tables in a Spark catalog database, stored as Parquet, by default in Spark's warehouse folder."""

    def __init__(self, spark: SparkSession, database: str, star: StarSpec = FOOD_PRICE_STAR, location: str | None = None):
        super().__init__(spark, star)
        self.database = database
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _write(self, table: str, df: DataFrame, mode: str, last_id: int | None = None) -> None:
        df.write.mode(mode).format("parquet").saveAsTable(self.name(table))

    def create_view(self, name: str = FLAT_VIEW, shared: bool = False) -> None:
        """Let SQL read the flat view, one row per fact with all its members, by name.

        Spark keeps the view's text and no rows, so queries also see what later loads append.  The view
        belongs to the session, or to the database and all its users if ``shared``.
        """
        joins = " ".join(f"JOIN {self.name(d.table)} USING ({d.surrogate_key})" for d in self.star.dimensions)
        kind, target = ("VIEW", f"`{self.database}`.`{name}`") if shared else ("TEMPORARY VIEW", f"`{name}`")
        self.spark.sql(f"CREATE OR REPLACE {kind} {target} AS "
                       f"SELECT {', '.join(VIEW_COLUMNS)} FROM {self.name(self.star.fact_table)} {joins}")


class JdbcWarehouse(Warehouse):
    """Tables in a relational database reached over JDBC.

    ``properties`` carries the driver class and credentials; string columns are
    declared as ``text_type`` when a table is created (``VARCHAR(1024)`` by
    default, for databases without an unbounded text type; ``None`` keeps the
    type Spark's dialect for the database picks).  With ``read_partitions`` above one, a table is read
    by that many parallel range queries over its surrogate key (bounds taken
    from the database first), instead of one query through one connection.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 star: StarSpec = FOOD_PRICE_STAR, text_type: str | None = "VARCHAR(1024)",
                 read_partitions: int = 1):
        super().__init__(spark, star)
        self.url = url
        self.properties = dict(properties or {})
        self.text_type = text_type
        self.read_partitions = read_partitions

    def _connect(self):
        """A connection of the Spark driver's own, for statements that Spark's writer has no form for."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def exists(self, table: str) -> bool:
        connection = self._connect()
        try:
            tables = connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), "%", None)
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == table.lower():
                    return True
            return False
        finally:
            connection.close()

    def _move_rows(self, source: str, table: str) -> None:
        """Insert all rows of ``source`` in one statement, then drop it."""
        names = [{c.lower(): f'"{c}"' for c in self.spark.read.jdbc(self.url, t, properties=self.properties).columns}
                 for t in (table, source)]
        common = [c for c in names[1] if c in names[0]]
        connection = self._connect()
        try:
            statement = connection.createStatement()
            statement.executeUpdate(f"INSERT INTO {table} ({', '.join(names[0][c] for c in common)}) "
                                    f"SELECT {', '.join(names[1][c] for c in common)} FROM {source}")
            statement.executeUpdate(f"DROP TABLE {source}")
        finally:
            connection.close()

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        key = self.keys.get(table)
        if self.read_partitions > 1 and key:
            col = next(c for c in df.columns if c.lower() == key.lower())
            low, high = (self.spark.read.format("jdbc").options(**self.properties)
                         .option("url", self.url)
                         .option("query", f'SELECT MIN("{col}") AS lo, MAX("{col}") AS hi FROM {table}')
                         .load().first())
            if low is not None:
                df = self.spark.read.jdbc(self.url, table, column=f'"{col}"', lowerBound=int(low),
                                          upperBound=int(high) + 1, numPartitions=self.read_partitions,
                                          properties=self.properties)
        by_lower = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                           for f in self.schemas[table].fields])

    def _write(self, table: str, df: DataFrame, mode: str, last_id: int | None = None) -> None:
        """Write rows; an append goes through a table of its own, as Spark commits each partition alone."""
        strings = [f.name for f in self.schemas[table].fields if isinstance(f.dataType, T.StringType)]
        props = dict(self.properties)
        if strings and self.text_type:
            props["createTableColumnTypes"] = ", ".join(f"{c} {self.text_type}" for c in strings)
        if mode == "overwrite":
            df.write.jdbc(self.url, table, mode=mode, properties=props | {"truncate": "true"})
            return
        if not self.exists(table):
            df.limit(0).write.jdbc(self.url, table, properties=props)
        loading = f"{table}_{uuid.uuid4().hex[:8]}"
        df.write.jdbc(self.url, loading, properties=props)
        self._move_rows(loading, table)


class GeneratedKeyWarehouse(JdbcWarehouse):
    """Tables in a database that generates the surrogate key of every row inserted without one.

    Other programs can insert rows between loads, as no key is chosen outside the database.  Rows that
    bring their keys, such as those of a copied warehouse, keep them.
    """

    TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DateType: "DATE"}

    def _column(self, table: str, column: T.StructField) -> str:
        kind = column.dataType
        if isinstance(kind, T.StringType):
            text = self.text_type or "CLOB"
        elif isinstance(kind, T.DecimalType):
            text = f"DECIMAL({kind.precision},{kind.scale})"
        else:
            text = self.TYPES[type(kind)]
        key = " GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY" if column.name == self.keys[table] else ""
        return f'"{column.name}" {text}{key}'

    def _run(self, statement: str) -> None:
        connection = self._connect()
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def create(self, tables: list[str] | None = None) -> None:
        for table in tables or list(self.schemas):
            if not self.exists(table):
                self._run(f"CREATE TABLE {table} ({', '.join(self._column(table, c) for c in self.schemas[table])})")

    def append(self, table: str, df: DataFrame, last_id: int | None = None) -> None:
        """Append rows with their keys; the database goes on after the largest."""
        super().append(table, df, last_id)
        self._run(f'ALTER TABLE {table} ALTER COLUMN "{self.keys[table]}" RESTART WITH {self.last_id(table) + 1}')

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows and let the database choose their keys."""
        self._write(table, conform(df, T.StructType([c for c in self.schemas[table] if c.name != self.keys[table]])), "append")

    def generates_free_key(self, table: str) -> bool:
        """Whether a row inserted without a key gets one that no other row has.  The row is taken back."""
        key, other = self.keys[table], next(c.name for c in self.schemas[table] if c.name != self.keys[table])
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            statement.executeUpdate(f'INSERT INTO {table} ("{other}") VALUES (NULL)', 1)
            keys = statement.getGeneratedKeys()
            keys.next()
            same = statement.executeQuery(f'SELECT COUNT(*) FROM {table} WHERE "{key}" = {keys.getLong(1)}')
            same.next()
            return same.getInt(1) == 1
        finally:
            connection.rollback()
            connection.close()
