"""Subscribing to the usage topic.

``BrokerSettings`` holds the connection configuration and maps it to the
Kafka source's option names.  Passwords are wrapped in :class:`Secret`, whose
``repr`` and ``str`` never show the value, so settings can be logged or
printed safely.  Where no broker is reachable, a folder of files with the
topic record schema stands in for the topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from churnlab.sources.tables import SCHEMAS


class Secret:
    """A password that does not print."""

    __slots__ = ("_value",)

    def __init__(self, value: str | None):
        self._value = value

    def reveal(self) -> str | None:
        return self._value

    def __repr__(self) -> str:
        return "Secret('***')" if self._value is not None else "Secret(None)"

    __str__ = __repr__


@dataclass(frozen=True)
class BrokerSettings:
    """Connection and subscription settings of a topic reader."""

    bootstrap_servers: str
    subscribe: str
    security_protocol: str = "SSL"
    ssl_truststore_location: str | None = None
    ssl_keystore_location: str | None = None
    keystore_password: Secret = field(default_factory=lambda: Secret(None))
    truststore_password: Secret = field(default_factory=lambda: Secret(None))
    key_password: Secret = field(default_factory=lambda: Secret(None))
    fail_on_data_loss: bool = False
    include_headers: bool = True
    starting_offsets: str = "latest"

    def options(self) -> dict[str, str]:
        """Kafka source options; secrets are revealed only here."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": self.security_protocol,
            "kafka.ssl.truststore.location": self.ssl_truststore_location,
            "kafka.ssl.keystore.location": self.ssl_keystore_location,
            "kafka.ssl.keystore.password": self.keystore_password.reveal(),
            "kafka.ssl.truststore.password": self.truststore_password.reveal(),
            "kafka.ssl.key.password": self.key_password.reveal(),
            "subscribe": self.subscribe,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "includeHeaders": str(self.include_headers).lower(),
            "startingOffsets": self.starting_offsets,
        }
        return {k: v for k, v in opts.items() if v is not None}


def read_topic(spark: SparkSession, settings: BrokerSettings, fmt: str = "kafka") -> DataFrame:
    """Subscribe to the topic as a stream of raw records."""
    return spark.readStream.format(fmt).options(**settings.options()).load()


def read_topic_files(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files with the topic record schema, read as a stream.

    Files are taken in arrival order, ``max_files_per_trigger`` at a time; the
    stream's checkpoint records which files were processed."""
    reader = (spark.readStream.schema(SCHEMAS["usage_feed"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
