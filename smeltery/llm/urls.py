"""Allow or block URLs using host and path rules stored in memory-mapped arrays sorted by digest."""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery import filesystem
from smeltery.llm.rows import map_batches, utf8, append_struct_fields
from smeltery.workspace import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"
FILE_BYTES = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """An index of URL rules, stored as Arrow files sorted by digest and distributed to every executor.

    The files are memory-mapped, so all workers on a machine share one copy in the page cache.
    """

    files: list[str]
    longest_host: int
    path_lengths: list[int]
    digest_bits: int

    def candidates(self, host: bytes, path: bytes) -> Iterator[bytes]:
        """Yield candidate rules for a URL, longest host first, limited by the indexed host and path lengths."""
        labels = host[-self.longest_host - 1 :].split(b".")
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        for start in range(len(host) > self.longest_host, len(labels)):
            domain = b".".join(labels[start:])
            yield from (domain + prefix for prefix in prefixes)

    def look_up(self, rules: list[bytes]) -> dict[int, str]:
        """Return the verdict of each rule found in the index, keyed by its position in ``rules``."""
        digests = np.array(
            [xxhash.xxh64_intdigest(rule, _SPARK_HASH_SEED) for rule in rules],
            np.uint64,
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        queries = pa.array(rules, pa.binary())
        verdicts = {}
        for name in self.files:
            batch = pa.ipc.open_stream(
                pa.memory_map(SparkFiles.get(name))
            ).read_next_batch()
            keys = batch["digest"].to_numpy()
            offsets = np.searchsorted(keys, digests, "left")
            ends = np.searchsorted(keys, digests, "right")
            # Rules with colliding digests are adjacent; each iteration checks the next one for an exact match.
            while (pending := np.flatnonzero(offsets < ends)).size:
                matches = batch.take(offsets[pending]).append_column(
                    "position", pa.array(pending)
                )
                matches = matches.filter(
                    pc.equal(matches["rule"], queries.take(pending))
                )
                verdicts.update(
                    zip(matches["position"].to_pylist(), matches["verdict"].to_pylist())
                )
                offsets += 1
        return verdicts


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_rules(
    rules: DataFrame, file_bytes: int = FILE_BYTES, digest_bits: int = 64
) -> RuleIndex:
    """Hash, sort and distribute ``rules (host, path, verdict)`` as files of about ``file_bytes`` each.

    A null path is treated as empty and matches every path. Rules are ignored if they lack a host or a valid
    verdict, or could never match a URL. If a rule has both verdicts, block takes precedence. The total size
    is computed first, then tasks sort and write the files in parallel. Lowering ``digest_bits`` causes more
    hash collisions and therefore more string comparisons.
    """
    spark = rules.sparkSession
    valid_df = (
        rules.select(
            _lower_ascii("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", utf8(F.concat("host", "path")))
        .withColumn("digest", F.shiftright(F.xxhash64("rule"), 64 - digest_bits))
    )
    valid_df = materialize(valid_df, "url-rules")
    total_bytes, max_host_length, path_lengths = valid_df.selectExpr(
        "coalesce(sum(length(rule) + 24), 0)",
        "coalesce(max(octet_length(host)), 0)",
        "collect_set(octet_length(path))",
    ).first()

    index_dir = scratch_folder(spark, "url-index")
    num_files = math.ceil(total_bytes / file_bytes) or 1
    sharded_df = valid_df.select(
        F.pmod("digest", F.lit(num_files)).alias("part"), "digest", "rule", "verdict"
    )
    streams = (
        sharded_df.repartition(num_files, "part")
        .groupBy("part")
        .applyInArrow(_serialize_sorted_rules, "stream binary")
    )
    # The text writer preserves raw bytes, and Arrow stops reading before the trailing newline the writer adds.
    writer = streams.select(F.col("stream").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(index_dir, compression="none")
    files = [
        entry
        for entry in filesystem.children(spark, index_dir)
        if entry.size and not entry.is_hidden
    ]
    for entry in files:
        spark.sparkContext.addFile(entry.path)
    return RuleIndex(
        [entry.name for entry in files],
        max_host_length,
        sorted(path_lengths),
        digest_bits,
    )


def _serialize_sorted_rules(rules: pa.Table) -> pa.Table:
    table = rules.drop_columns("part").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"stream": [sink.getvalue().to_pybytes()]})


def filter_urls(pages: DataFrame, index: RuleIndex, default: str = ALLOW) -> DataFrame:
    """Append the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased and any port retained.
    The path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest match wins,
    with ties going to the longer host. If nothing matches, ``rule`` is null and the verdict is ``default``.
    Rows are evaluated independently without a shuffle, and lookups are bounded regardless of URL length.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these four names
    are replaced.
    """

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        candidates = [
            (row, rule)
            for row, url in enumerate(urls)
            for rule in index.candidates(*url)
        ]
        rules = [None] * len(hosts)
        verdicts = [default] * len(hosts)
        for position, verdict in sorted(
            index.look_up([rule for _, rule in candidates]).items()
        ):
            row, rule = candidates[position][0], candidates[position][1].decode()
            if len(rule) > len(rules[row] or ""):
                rules[row], verdicts[row] = rule, verdict
        columns = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = append_struct_fields(
        pages, F.struct(_lower_ascii(host).alias("host"), path.alias("path"))
    )
    return map_batches(
        parsed_df,
        match_rules,
        "rule string, verdict string",
        utf8("host"),
        utf8("path"),
    )
