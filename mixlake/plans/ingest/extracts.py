"""Weekly delivery of source system extracts to the landing area."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from mixlake.session import run_concurrently
from mixlake.sources.dataset import read_table_parallel, get_table_path
from mixlake.sources.feeds import DATED_FEEDS, Feed
from mixlake.sources.files import FileSystemClient
from mixlake.sources.landing import Delivery, LandingArea

log = logging.getLogger(__name__)


def land_extracts(
    landing: LandingArea,
    data_dir: str,
    file_date: date,
    feeds: Sequence[Feed] = DATED_FEEDS,
) -> dict[str, list[Delivery]]:
    """Export each feed's dataset table to the landing area, dated ``file_date``, and return the deliveries by feed.

    A missing table logs a warning and does not block the other feeds.
    """
    spark = landing.spark

    def upload(feed: Feed) -> tuple[str, list[Delivery]]:
        source_path = get_table_path(data_dir, feed.bronze_name)
        if not FileSystemClient(spark, source_path).exists(source_path):
            log.warning(
                "Nothing is delivered for %s: %s is missing", feed.name, source_path
            )
            return feed.name, []
        return feed.name, [
            landing.deliver(
                feed, read_table_parallel(spark, data_dir, feed.bronze_name), file_date
            )
        ]

    return dict(run_concurrently(spark, *(partial(upload, feed) for feed in feeds)))
