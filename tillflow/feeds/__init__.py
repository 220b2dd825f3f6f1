"""Sales, delivery and order feeds that load raw records into bronze, silver, quarantine, gold and monitoring tables."""

from tillflow.feeds.base import Feed
from tillflow.feeds.deliveries import DELIVERIES
from tillflow.feeds.orders import ORDERS
from tillflow.feeds.sales import SALES

FEEDS: dict[str, Feed] = {feed.name: feed for feed in (SALES, DELIVERIES, ORDERS)}

__all__ = ["DELIVERIES", "FEEDS", "ORDERS", "SALES", "Feed"]
