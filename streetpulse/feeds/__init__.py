"""Feed definitions: message schemas, validation rules, documents and typed records."""

from streetpulse.feeds.base import Conversion, Feed, MapFeed
from streetpulse.feeds.docks import DOCKS
from streetpulse.feeds.intensity import INTENSITY
from streetpulse.feeds.lanes import LANES
from streetpulse.feeds.parking import PARKING
from streetpulse.feeds.stations import STATIONS
from streetpulse.feeds.traffic import TRAFFIC

FEEDS = (TRAFFIC, PARKING, INTENSITY, LANES, STATIONS)
TIMED_FEEDS = tuple(feed for feed in FEEDS if feed.timed)

__all__ = [
    "DOCKS",
    "FEEDS",
    "INTENSITY",
    "LANES",
    "PARKING",
    "STATIONS",
    "TIMED_FEEDS",
    "TRAFFIC",
    "Conversion",
    "Feed",
    "MapFeed",
]
