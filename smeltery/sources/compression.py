"""Read uncompressed text files that have a compression extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import filesystem
from smeltery.sources.inventory import is_visible_sql

# File extensions that Spark decompresses automatically, mapped to their magic bytes.
_MAGIC_BYTES = {
    ".gz": b"\x1f\x8b",
    ".gzip": b"\x1f\x8b",
    ".bz2": b"BZh",
    ".zst": b"\x28\xb5\x2f\xfd",
    ".zstd": b"\x28\xb5\x2f\xfd",
}


def codec_options(plain_extension: str | None) -> dict[str, str]:
    """Return reader options that disable decompression for files with this extension."""
    if plain_extension is None:
        return {}
    return {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": plain_extension,
        # The shaded Hadoop client bundled with Spark uses this key for the same setting.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": plain_extension,
    }


def find_plain_extension(spark: SparkSession, path: str) -> str | None:
    """Find a compression extension under ``path`` whose files are all actually uncompressed.

    Such files come from downloads that decompress on the fly. Hadoop's passthrough codec applies to every file
    with one extension, so a source stays unreadable if it has two such extensions, or mixes compressed and
    uncompressed files under one. For a correctly named source, this only lists the files and reads the magic
    bytes of one file per extension.
    """

    def scan_files(file_format: str, extension_glob: str, **options: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{extension_glob}", **options
        )
        files = reader.load(filesystem.without_globs(path), file_format)
        return files.filter(
            f"_metadata.file_size > 0 AND {is_visible_sql(spark, path)}"
        )

    candidate_files = scan_files("binaryFile", f"{{{','.join(_MAGIC_BYTES)}}}").select(
        "path"
    )
    if candidate_files.isEmpty():
        return None
    for extension, signature in _MAGIC_BYTES.items():
        sample_file = candidate_files.filter(F.col("path").endswith(extension)).first()
        if (
            sample_file
            and filesystem.read_leading_bytes(spark, sample_file.path, len(signature))
            != signature
        ):
            lines = scan_files("text", extension, **codec_options(extension))
            if lines.filter(
                F.startswith(F.col("value").cast("binary"), F.lit(signature))
            ).isEmpty():
                return extension
    return None
