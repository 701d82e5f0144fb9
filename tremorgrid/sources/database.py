"""Keyed tables in a relational database, written and read over JDBC by the executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.operators.quality import Checks, enforce_checks
from tremorgrid.scratch import materialize_with_count
from tremorgrid.session import SettingError, is_single_process
from tremorgrid.storage import Storage

SETTINGS_PREFIX = "spark.tremorgrid.jdbc."

_SQL_TYPES = {
    "key": "VARCHAR(4000)",
    "short_text": "VARCHAR(200)",
    "text": "TEXT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}
_DERBY_TYPES = {**_SQL_TYPES, "text": "CLOB"}
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_embedded: bool = False
    ) -> "Database":
        """Build from `spark.tremorgrid.jdbc.url`, `.user`, `.password` and `.connections`.

        With `or_embedded`, a missing URL falls back to a temporary Derby database. It is visible
        only to the process that opened it, so it works in local mode but not on a cluster.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        credentials = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name)
        }
        url = get_setting("url")
        if not url and or_embedded and is_single_process(spark):
            url = _get_embedded_jdbc_url(spark)
        if not url:
            raise SettingError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach."
            )
        return cls(
            spark, url, credentials, int(get_setting("connections") or cls.connections)
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def execute(self, *statements: str) -> None:
        with self.transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def answer(self, query: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self.properties
        )

    def replace_tables(self, *table_dfs: tuple["DatabaseTable", DataFrame]) -> None:
        """Overwrite each table with its DataFrame, atomically across all tables.

        Missing tables are created. Existing ones keep their indexes, grants and views.
        """
        with ExitStack() as stack:
            statements = []
            for table, df in table_dfs:
                staging_context = table._staged(
                    *materialize_with_count(table._stored_form(df))
                )
                build_statements = table._refill if table._exists() else table._promote
                statements += build_statements(stack.enter_context(staging_context))
            self.execute(*statements)

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction. Commit on success and roll back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class DatabaseColumn:
    name: str
    kind: str
    required: bool = False


_METADATA_COLUMNS = (
    DatabaseColumn("digest", "bigint", required=True),
    DatabaseColumn("key_length", "bigint", required=True),
)


@dataclass(frozen=True)
class DatabaseTable:
    """A table keyed by its first `key_width` columns, with optional secondary `indexes`.

    Each row also stores a hash of its values in `digest`. The hash is used for change detection
    and, because it is uniformly distributed, as the partition column for parallel JDBC reads.
    """

    database: Database
    name: str
    columns: Sequence[DatabaseColumn]
    key_width: int = 1
    indexes: Sequence[Sequence[str]] = ()

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"{self.name!r} is not a plain table name")

    def read(self) -> DataFrame:
        database = self.database
        return database.spark.read.jdbc(
            database.url,
            f'"{self.name}"',
            column="digest",
            lowerBound=-(2**62),
            upperBound=2**62,
            numPartitions=database.connections,
            properties={**database.properties, "fetchsize": "5000"},
        )

    def upsert(self, rows: DataFrame) -> int:
        """Upsert rows by key and return the number of new or changed rows.

        The executors load a staging table, which is then applied in a single transaction, so the
        change is atomic for readers. The table is created if it does not exist.
        """
        changed_df = self._stored_form(rows)
        exists = self._exists()
        if exists:
            join_keys = [*self._key, "digest"]
            changed_df = changed_df.join(
                self.read().select(join_keys), join_keys, "anti"
            )
        changed_df, count = materialize_with_count(changed_df)
        if count or not exists:
            # Uniqueness of a composite key is enforced by the staging table's primary key.
            unique_key = self._key[0] if self.key_width == 1 else None
            enforce_checks(
                changed_df,
                Checks([c.name for c in self.columns if c.required], unique_key),
                self.name,
            )
            with self._staged(changed_df, count) as staging_name:
                self.database.execute(
                    *(
                        self._merge(staging_name)
                        if exists
                        else self._promote(staging_name)
                    )
                )
        return count

    @property
    def _key(self) -> list[str]:
        return [column.name for column in self.columns[: self.key_width]]

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        first_column, *_ = column_names = [column.name for column in self.columns]
        digest_sql = f"shiftright(xxhash64({', '.join(f'{n}, isnull({n})' for n in column_names)}), 1)"
        return rows.selectExpr(
            *column_names,
            f"{digest_sql} AS digest",
            f"length({first_column}) AS key_length",
        )

    @contextmanager
    def _staged(self, rows: DataFrame, expected_count: int) -> Iterator[str]:
        """Load each row exactly once into a temporary staging table and yield the table name.

        A task that is lost just after committing is retried and writes duplicates. The row count
        check detects this and restarts the load.
        """
        database = self.database
        staging_table = replace(
            self, name=f"{self.name}_staging_{uuid.uuid4().hex[:12]}"
        )
        writer = rows.repartition(database.connections, "digest").write.option(
            "batchsize", 5000
        )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            database.execute(
                f'CREATE TABLE "{staging_table.name}" ({self._definitions()})'
            )
            try:
                writer.jdbc(
                    database.url,
                    f'"{staging_table.name}"',
                    "append",
                    database.properties,
                )
                if staging_table._row_count() == expected_count:
                    primary_key = ", ".join(self._primary_key())
                    database.execute(
                        f'ALTER TABLE "{staging_table.name}" ADD PRIMARY KEY ({primary_key})'
                    )
                    yield staging_table.name
                    return
            finally:
                if staging_table._exists():
                    database.execute(f'DROP TABLE "{staging_table.name}"')
        raise RuntimeError(
            f"Could not stage {self.name} in {_MAX_LOAD_ATTEMPTS} attempts"
        )

    def _merge(self, staging_name: str) -> list[str]:
        target = f'"{self.name}"'
        match_condition = " AND ".join(
            f"s.{k} = {target}.{k}" for k in self._primary_key()
        )
        return [
            f'DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM "{staging_name}" s WHERE {match_condition})',
            f'INSERT INTO {target} SELECT * FROM "{staging_name}"',
        ]

    def _refill(self, staging_name: str) -> list[str]:
        target = f'"{self.name}"'
        return [
            f"DELETE FROM {target}",
            f'INSERT INTO {target} SELECT * FROM "{staging_name}"',
        ]

    def _promote(self, staging_name: str) -> list[str]:
        rename_template = (
            'RENAME TABLE "{}"' if self.database.is_derby else 'ALTER TABLE "{}" RENAME'
        )
        return [
            f'{rename_template.format(staging_name)} TO "{self.name}"',
            *map(self._index, self.indexes),
        ]

    def _index(self, columns: Sequence[str]) -> str:
        columns_sql = ", ".join(f'"{column}"' for column in columns)
        return f'CREATE INDEX "{"_".join([self.name, *columns])}" ON "{self.name}" ({columns_sql})'

    def _primary_key(self) -> list[str]:
        """Return the quoted key columns, plus `key_length` on Derby, which ignores trailing spaces."""
        key_columns = [f'"{name}"' for name in self._key]
        return [*key_columns, '"key_length"'] if self.database.is_derby else key_columns

    def _exists(self) -> bool:
        with self.database.transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            return metadata.getTables(
                None, connection.getSchema(), self.name, None
            ).next()

    def _row_count(self) -> int:
        with self.database.transaction() as statement:
            result = statement.executeQuery(f'SELECT COUNT(*) FROM "{self.name}"')
            result.next()
            return result.getLong(1)

    def _definitions(self) -> str:
        types = _DERBY_TYPES if self.database.is_derby else _SQL_TYPES
        return ", ".join(
            f'"{c.name}" {types[c.kind]}{" NOT NULL" if c.required else ""}'
            for c in (*self.columns, *_METADATA_COLUMNS)
        )


def _get_embedded_jdbc_url(spark: SparkSession) -> str:
    temp_uri = f"file:{tempfile.gettempdir()}"
    db_dir = Storage(spark, temp_uri).make_temporary_folder(temp_uri, "database").path
    db_dir = db_dir.removeprefix("file:")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    return f"jdbc:derby:{db_dir}/events;create=true"
