"""Resumable Structured Streaming jobs."""

from tickloom.streaming.mailbox import MailboxThrottle
from tickloom.streaming.records import (
    GlobalSumForwarder,
    KeyedSumForwarder,
    TopicArchive,
)
from tickloom.streaming.registry import (
    HeartbeatIngest,
    ParentChangeFeed,
    ParentHistory,
    RegistryUpsert,
)
from tickloom.streaming.sensors import (
    CoherenceMonitor,
    MessageRouter,
    OrderedMovingAverage,
    SharedThresholdMonitor,
    SiteState,
)
from tickloom.streaming.sweeps import (
    GatewayMonitor,
    MissingNodeMonitor,
    TopologyPublisher,
    WallClockMonitor,
)
from tickloom.streaming.traffic import (
    FinalWindows,
    PopularPages,
    RunningTopPages,
    TrafficLoadTest,
    TrafficMonitor,
    TrafficReports,
)

__all__ = [
    "CoherenceMonitor",
    "FinalWindows",
    "GatewayMonitor",
    "GlobalSumForwarder",
    "HeartbeatIngest",
    "KeyedSumForwarder",
    "MailboxThrottle",
    "MessageRouter",
    "MissingNodeMonitor",
    "OrderedMovingAverage",
    "ParentChangeFeed",
    "ParentHistory",
    "PopularPages",
    "RegistryUpsert",
    "RunningTopPages",
    "SharedThresholdMonitor",
    "SiteState",
    "TopicArchive",
    "TopologyPublisher",
    "TrafficLoadTest",
    "TrafficMonitor",
    "TrafficReports",
    "WallClockMonitor",
]
