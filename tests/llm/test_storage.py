"""Storage configuration tests. All endpoints and credentials are fake; no store is contacted."""

import pickle

import pytest
from pyarrow import fs

from foldwise.llm.documents import SCHEMAS
from foldwise.llm.storage import Storage
from foldwise.llm.warc import read_archives, write_archives
from foldwise.session import session_settings, create_local_df


def capture_filesystem_args(spark, monkeypatch, fs_class_name, path, settings):
    """Return the filesystem constructor arguments a task would use, and the resolved path."""
    monkeypatch.setattr(
        fs, fs_class_name, lambda *args, **kwargs: (args, kwargs), raising=False
    )
    with session_settings(spark, settings):
        storage = Storage.of(spark, path)
    assert repr(storage) == "Storage()"
    return pickle.loads(pickle.dumps(storage)).open(path)


def test_per_bucket_settings_override_global_settings(spark, monkeypatch):
    settings = {
        "fs.s3a.access.key": "made-up id",
        "fs.s3a.secret.key": "made-up key",
        "fs.s3a.endpoint": "all.example",
        "fs.s3a.bucket.crawl.endpoint": "crawl.example:9000",
        "fs.s3a.bucket.other.connection.ssl.enabled": "false",
    }
    (_, options), path = capture_filesystem_args(
        spark, monkeypatch, "S3FileSystem", "s3a://crawl/a b", settings
    )
    assert path == "crawl/a b"
    assert options == {
        "access_key": "made-up id",
        "secret_key": "made-up key",
        "endpoint_override": "crawl.example:9000",
        "scheme": "https",
    }


def test_hdfs_receives_nameservice_settings_but_not_s3_credentials(spark, monkeypatch):
    settings = {"dfs.nameservices": "lake", "fs.s3a.secret.key": "made-up key"}
    fs_args, path = capture_filesystem_args(
        spark, monkeypatch, "HadoopFileSystem", "hdfs://lake/crawl", settings
    )
    assert (fs_args[0], path) == (("hdfs://lake", 0), "/crawl")
    assert fs_args[1]["extra_conf"].items() & settings.items() == {
        ("dfs.nameservices", "lake")
    }


def test_unsupported_schemes_fail_fast(spark):
    pages = create_local_df(spark, [], SCHEMAS["pages"])
    with pytest.raises(ValueError, match="cannot open ftp paths"):
        write_archives(pages, "ftp://files.example/crawl")
    with pytest.raises(ValueError, match="cannot open ftp paths"):
        read_archives(spark, "ftp://files.example/crawl")
