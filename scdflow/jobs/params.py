"""Pinned run parameters of the packaged jobs, so their results are reproducible."""

import datetime as dt

from scdflow.spec import RunContext

# batch id, run date and load timestamp of single-run jobs
RUN = RunContext("RUN_20240701_000000", dt.date(2024, 7, 1))
# files dated before this day form the initial feed of a full run
SPLIT_DATE = dt.date(2024, 4, 1)
# run date of the merge in a full run
MERGE_DATE = dt.date(2024, 7, 1)
# snapshot and diff dates over the stored history
SNAPSHOT_DATE = dt.date(2023, 6, 30)
DIFF_FROM = dt.date(2022, 12, 31)
DIFF_TO = dt.date(2023, 12, 31)
# sizes of top-k reports and the sample fraction of sampled estimates
TOP_CHANGED_K = 100
TOP_FEED_KEYS_K = 20
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
