"""Streaming jobs for customer sign-ups. Redelivered sign-ups are deduplicated by customer id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text
from tablewash.operators.dedup import first_id
from tablewash.operators.inserts import split_rows
from tablewash.plans import customers
from tablewash.streaming.job import StreamJob, cached


class CleanSignups(StreamJob):
    """Cleans each sign-up's contact fields and appends it to ``signups``. Accounts are not merged."""

    feed = "customer_signups"
    ignores_redeliveries = True

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table("signups").write(
            customers.repair_contacts(batch, self.delivery["city_mapping"]), batch_id
        )

    def result(self) -> DataFrame:
        signups = self.table("signups").read()
        return signups.select(
            "customer_id",
            "email",
            "phone",
            "city",
            "postal_code",
            "origin",
            "signed_up_at",
        )


class DuplicateSignups(StreamJob):
    """Maintains ``first_accounts``: the earliest sign-up and the account count per email."""

    feed = "customer_signups"
    ignores_redeliveries = True

    def select(self, stream: DataFrame) -> DataFrame:
        keyed = stream.select(
            F.col("customer_id").alias("first_customer_id"),
            customers.email_match_key().alias("email_key"),
            F.col("signed_up_at").alias("first_signed_up_at"),
        )
        return keyed.filter(F.isnotnull("email_key"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table("first_accounts", self._merge).write(
            batch.withColumn("n_accounts", F.lit(1)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("first_accounts", self._merge).read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("email_key").agg(
            first_id("first_customer_id", ["first_signed_up_at"]).alias(
                "first_customer_id"
            ),
            F.min("first_signed_up_at").alias("first_signed_up_at"),
            F.sum("n_accounts").alias("n_accounts"),
        )


class SignupQuality(StreamJob):
    """Maintains ``hourly_quality``: counts of sign-ups and data quality issues per hour and origin.

    Sign-ups with a null timestamp cannot be assigned to an hour and are appended to ``untimed_quarantine``.
    """

    feed = "customer_signups"
    ignores_redeliveries = True

    def process(self, batch: DataFrame, batch_id: int) -> None:
        timestamped, quarantined = split_rows(batch, F.isnotnull("signed_up_at"))
        # Avoid date_trunc, which would apply the session time zone and its DST rules to the shop's local time.
        day_start = F.col("signed_up_at").cast("date").cast("timestamp_ntz")
        hour_start = day_start + F.make_dt_interval(hours=F.hour("signed_up_at"))
        counts = timestamped.groupBy(hour_start.alias("hour_start"), "origin").agg(
            F.count("*").alias("n_signups"),
            F.count_if(text.is_missing("email")).alias("n_email_missing"),
            F.count_if(customers.phone_match_key().isNull()).alias("n_phone_unusable"),
            F.count_if(~customers.has_valid_postal_code()).alias("n_postal_invalid"),
        )
        with cached(batch):
            self.table("hourly_quality", self._merge).write(counts, batch_id)
            self.table("untimed_quarantine").write(quarantined, batch_id)

    def result(self) -> DataFrame:
        return self.table("hourly_quality", self._merge).read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        keys = ["hour_start", "origin"]
        return df.groupBy(*keys).agg(
            *(F.sum(metric).alias(metric) for metric in df.drop(*keys).columns)
        )


def stream_clean_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sign-ups as a stream, deduplicating them and cleaning their contact fields."""
    return CleanSignups(spark, data_dir).replay()


def stream_duplicate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sign-ups as a stream, tracking the first account per email to detect duplicate registrations."""
    return DuplicateSignups(spark, data_dir).replay()


def stream_signup_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sign-ups as a stream, counting data quality issues per hour and origin to detect a degrading source."""
    return SignupQuality(spark, data_dir).replay()
