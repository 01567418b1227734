"""The stored change feed as a stream whose position is a resume token.

Spark keeps the last token in the query's checkpoint, so a restart goes on behind it, and a
new query can start behind any token.  Tokens are compared by code point.  A micro-batch
is the records of one range of tokens, dealt out by the row groups that may hold them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ordertide.schemas import CHANGE_RECORD_DDL
from ordertide.sources import filesystem

_RECORD = pa.schema([
    ("resume_token", pa.string()), ("cluster_time", pa.timestamp("us", "UTC")), ("operationType", pa.string()),
    ("ns", pa.struct([("db", pa.string()), ("coll", pa.string())])), ("documentKey", pa.struct([("_id", pa.string())])),
    ("fullDocument", pa.string()),
    ("updateDescription", pa.struct([("updatedFields", pa.string()), ("removedFields", pa.list_(pa.string()))]))])


@dataclass
class TokenRange(InputPartition):
    """Records of one row group with tokens after ``after`` and up to ``last``."""

    path: str
    row_group: int
    after: str
    last: str


def _in_range(after: str, last: str) -> ds.Expression:
    return (ds.field("resume_token") > after) & (ds.field("resume_token") <= last)


class TokenFeedReader(DataSourceStreamReader):
    """Reads a folder or file of change records by ranges of tokens."""

    def __init__(self, path: str, after: str):
        self.path, self.after = path, after
        self.greatest: dict[str, str] = {}

    def _files(self, file: str | None = None) -> ds.FileSystemDataset:
        """The feed's files, or one of them, on the filesystem that the path names."""
        store, path = fs.FileSystem.from_uri(self.path) if ":/" in self.path else (fs.LocalFileSystem(), self.path)
        return ds.dataset(file or path, filesystem=store, format="parquet")

    def _greatest(self, file: ds.ParquetFileFragment) -> str:
        """The greatest token of a file: from its footer, or its tokens if that doesn't tell."""
        told = [(group.statistics or {}).get("resume_token") for group in file.row_groups]
        if all(told):
            return max((x["max"] for x in told), default="")
        return max((max(filter(None, batch.column(0).to_pylist()), default="") for batch in file.to_batches(columns=["resume_token"])),
                   default="")

    def initialOffset(self) -> dict:
        return {"token": self.after}

    def latestOffset(self) -> dict:
        """The greatest token so far; only files that are new since the last call are looked at."""
        for file in self._files().get_fragments():
            if file.path not in self.greatest:
                self.greatest[file.path] = self._greatest(file)
        return {"token": max([self.after, *self.greatest.values()])}

    def partitions(self, start: dict, end: dict) -> list[TokenRange]:
        chosen = _in_range(start["token"], end["token"])
        return [TokenRange(part.path, part.row_groups[0].id, start["token"], end["token"])
                for file in self._files().get_fragments(chosen) for part in file.split_by_row_group(chosen)]

    def read(self, partition: TokenRange) -> Iterator[pa.RecordBatch]:
        file = next(self._files(partition.path).get_fragments())
        for batch in file.subset(row_group_ids=[partition.row_group]).to_batches(filter=_in_range(partition.after, partition.last), columns=_RECORD.names):
            yield from pa.Table.from_batches([batch]).cast(_RECORD).to_batches()

    def commit(self, end: dict) -> None:
        pass


class TokenFeed(DataSource):
    """Options: ``path``, and ``resume_after``, the token behind which a new query starts (the first record without it)."""

    @classmethod
    def name(cls) -> str:
        return "change_feed_by_token"

    def schema(self) -> str:
        return CHANGE_RECORD_DDL

    def streamReader(self, schema) -> TokenFeedReader:
        return TokenFeedReader(self.options["path"], self.options.get("resume_after", ""))


def read_from_token(spark: SparkSession, path: str, resume_after: str | None = None) -> DataFrame:
    """Stream the change records stored at ``path``, from behind a token or from the first record."""
    spark.dataSource.register(TokenFeed)
    return spark.readStream.format(TokenFeed.name()).options(path=path, resume_after=resume_after or "").load()


def saved_token(spark: SparkSession, checkpoint: str) -> str | None:
    """The token up to which the query of a ``checkpoint`` has finished its work; None before its first batch.

    Another query, with a checkpoint of its own, can start behind it.
    """
    done = [int(name) for name in filesystem.names(spark, f"{checkpoint}/commits")]
    if not done:
        return None
    text = spark.read.text(f"{checkpoint}/offsets/{max(done)}", wholetext=True).first()[0]
    return json.loads(text.strip().splitlines()[-1])["token"]
