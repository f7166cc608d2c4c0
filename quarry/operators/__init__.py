"""DataFrame-to-DataFrame operators.

* ``mentions``   -- term mention filters, inverted indexes and rankings.
* ``words``      -- tokenising, normalising and counting words.
* ``threads``    -- questions, answers and per-thread aggregates.
* ``clustering`` -- seeded sampling, k-means and cluster summaries.
* ``stats``      -- whole-column aggregates and quantile sketches.
"""

from quarry.operators import clustering, mentions, stats, threads, words

__all__ = ["clustering", "mentions", "stats", "threads", "words"]
