"""Configuration for S3-compatible object stores. The session requires ``hadoop-aws``."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from salesmart import filesystem
from salesmart.sources.file_tasks import TaskFolder


@dataclass(frozen=True)
class ObjectStore:
    """S3 connection settings. Without keys, the cluster's credential provider chain is used."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    use_tls: bool = True
    path_style: bool = False

    def hadoop_settings(self, bucket: str) -> dict[str, str]:
        """Return S3A settings scoped to ``bucket``."""
        settings = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "connection.ssl.enabled": str(self.use_tls).lower(),
            "path.style.access": str(self.path_style).lower(),
        }
        return {
            f"fs.s3a.bucket.{bucket}.{key}": value
            for key, value in settings.items()
            if value
        }

    def attach(self, spark: SparkSession, uri: str) -> str:
        """Configure the session for the bucket in ``uri`` and return the URI for Spark to use."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme not in ("s3", "s3a"):
            return uri
        for key, value in self.hadoop_settings(parsed_uri.netloc).items():
            spark._jsc.hadoopConfiguration().set(key, value)
        return parsed_uri._replace(scheme="s3a").geturl()


def resolve_task_folder(spark: SparkSession, location: str) -> TaskFolder:
    """Resolve ``location`` for PyArrow tasks, using the session's settings and keys on S3A."""
    if not location.startswith("s3a://"):
        return TaskFolder(filesystem.qualified_uri(spark, location))
    bucket = urlsplit(location).netloc
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        "access_key": get_setting("access.key"),
        "secret_key": get_setting("secret.key"),
        "endpoint_override": get_setting("endpoint"),
        "scheme": (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        ),
    }
    return TaskFolder(location, options)
