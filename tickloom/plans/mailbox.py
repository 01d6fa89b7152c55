"""Queries over ``mailbox_messages`` and ``mailbox_limits``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import mailbox
from tickloom.session import new_scratch_path
from tickloom.sources.replay import TableReplayer
from tickloom.sources.tables import load
from tickloom.streaming.mailbox import MailboxThrottle


def throttle_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's outcome under the default limits: pass two, then hold three and release them."""
    return mailbox.throttle_with_fixed_limits(load(spark, folder, "mailbox_messages"))


def throttle_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recipient's message delays and count of messages still held under the default limits."""
    return mailbox.compute_throttle_delays(load(spark, folder, "mailbox_messages"))


def throttle_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of held messages at each minute under the default limits, for buffer sizing."""
    return mailbox.compute_throttle_backlog(load(spark, folder, "mailbox_messages"))


def throttle_exempt(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's outcome under its recipient's latest limits, with exemptions applied."""
    return mailbox.throttle_with_exemptions(
        load(spark, folder, "mailbox_messages"), load(spark, folder, "mailbox_limits")
    )


def mailbox_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages delivered by the streaming throttle, with limit updates applied mid-stream."""
    with TableReplayer(
        spark, folder, "mailbox_messages", "mailbox_limits", by="ts"
    ) as replayer:
        sources = {
            "messages": replayer.inbox("mailbox_messages"),
            "limits": replayer.inbox("mailbox_limits"),
        }
        job = MailboxThrottle(spark, output=new_scratch_path(spark), **sources).consume(
            replayer
        )
    return job.read("delivered").select(
        "mail_id", "recipient", "outcome", "released_by"
    )
