"""Monitoring of the trip feed: how many records are sent again, and how late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geogrid.tables import TRIP_RECEIPTS, TRIP_RECORDS, read_table


def resend_report(records: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC upload day: ``records``, re-sent ``copies`` and their median and longest delay.

    A record's earliest receipt is the original, every later one a copy. Receipts of unknown
    records are left out; delays are null on days without copies.
    """
    day_no = F.floor(F.unix_micros("uploaded_at") / 86_400_000_000).cast("int")
    days = records.groupBy("record_id").agg(F.min(F.date_add(F.lit("1970-01-01").cast("date"), day_no)).alias("upload_day"))
    order = Window.partitionBy("record_id").orderBy("received_at")
    first = F.first("received_at").over(order)
    sent = receipts.select("record_id", F.row_number().over(order).alias("copy"),
                           F.expr("unix_micros(received_at)").alias("at"), F.unix_micros(first).alias("first_at"))
    late = sent.where("copy > 1").select("record_id", F.expr("(at - first_at) div 1000000").alias("delay"))
    copies = late.join(days, "record_id").groupBy("upload_day").agg(
        F.count(F.lit(1)).alias("copies"), F.median("delay").alias("median_delay_s"), F.max("delay").alias("max_delay_s"))
    return days.groupBy("upload_day").agg(F.count(F.lit(1)).alias("records")).join(copies, "upload_day", "left").select(
        "upload_day", "records", F.coalesce("copies", F.lit(0)).alias("copies"), "median_delay_s", "max_delay_s")


def feed_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-send report of the whole trip feed."""
    return resend_report(read_table(spark, tables_dir, TRIP_RECORDS), read_table(spark, tables_dir, TRIP_RECEIPTS))
