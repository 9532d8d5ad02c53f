"""Direct file access from tasks, using the session's storage configuration.

Python workers cannot access Hadoop file systems, so they use Arrow's instead. The session's
settings are read once on the driver and serialized with the tasks, so both access the same storage
with the same credentials.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

from foldwise.session import resolve_hadoop_path

SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs")

# Maps Hadoop ``fs.s3a.`` config keys to Arrow ``S3FileSystem`` options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _split_hadoop_path(path: str) -> tuple[str, str, str]:
    """Split a fully qualified Hadoop path into its scheme, authority and path components."""
    return re.fullmatch(r"([\w+.-]+):(?://([^/]*))?(.*)", path).groups("")


@dataclass(frozen=True)
class Storage:
    """Hadoop settings for opening files in tasks. They may hold secrets, so ``repr`` omits them."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Storage:
        """Capture the session's settings for ``path``. Raise if its scheme is unsupported."""
        match = re.match(r"([\w+.-]+):/", str(path))
        scheme = (
            match[1]
            if match
            else resolve_hadoop_path(spark, path)[0].getUri().getScheme()
        )
        if scheme not in SCHEMES:
            raise ValueError(
                f"tasks cannot open {scheme} paths; use one of {', '.join(SCHEMES)}"
            )
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        settings = {}
        prefixes = {"hdfs": ["dfs."], "viewfs": ["dfs.", "fs.viewfs."]}
        prefixes |= dict.fromkeys(["s3", "s3a"], ["fs.s3a."])
        for prefix in prefixes.get(scheme, []):
            props = hadoop_conf.getPropsWithPrefix(prefix)
            settings |= {prefix + name: props[name] for name in props}
        return cls(settings)

    def open(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it.

        Anything not in the settings, including ``gs`` credentials, uses the executor's defaults.
        """
        scheme, authority, file_path = _split_hadoop_path(path)
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self._s3_options(authority)), authority + file_path
        if scheme in ("hdfs", "viewfs"):
            host = f"{scheme}://{authority}" if authority else "default"
            return (
                fs.HadoopFileSystem(host, 0, extra_conf=dict(self.settings)),
                file_path,
            )
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        return filesystem, root.rstrip("/") + file_path

    def _s3_options(self, bucket: str) -> dict[str, str]:
        def get_conf(key: str) -> str | None:
            default = self.settings.get(f"fs.s3a.{key}")
            return self.settings.get(f"fs.s3a.bucket.{bucket}.{key}", default)

        options = {
            option: get_conf(key)
            for key, option in _S3_OPTIONS.items()
            if get_conf(key)
        }
        ssl_disabled = get_conf("connection.ssl.enabled") == "false"
        return options | {"scheme": "http" if ssl_disabled else "https"}
