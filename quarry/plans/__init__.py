"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

* ``ranking``    -- mention filters, inverted indexes and term rankings over
  ``articles`` / ``article_dump``.
* ``words``      -- tokenising and word counts over ``corpus_lines``.
* ``threads``    -- question and answer jobs over ``postings`` / ``posting_lines``.
* ``clustering`` -- seeding, k-means and cluster summaries over ``postings``.
* ``streams``    -- the streaming jobs, run until the available input is done.
* ``jobs``       -- whole pipelines taking input DataFrames and output folders.
* ``sql``        -- DuckDB statements stating exact results, for the tests.
"""
