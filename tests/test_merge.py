import os
import tempfile

import pyarrow.parquet as pq
from cinder.plans import films
from helpers import assert_frames_match


def _sorted(pdf):
    return pdf.sort_values(list(pdf.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def test_current_ratings_matches_sql(compare):
    compare(films.current_ratings, films.CURRENT_RATINGS_SQL)


def test_stream_restart(spark, sf_small, duck):
    t = pq.read_table(f"{sf_small}/ratings.parquet")
    src = tempfile.mkdtemp(prefix="cinder-stream-src-")
    step = (t.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(t.slice(i * step, step), f"{src}/ratings-{i}.parquet")
    held = f"{src}/ratings-2.parquet"
    os.rename(held, held + ".hold")
    out = tempfile.mkdtemp(prefix="cinder-current-")
    films.current_ratings(spark, src, out, glob="ratings-*.parquet", files_per_trigger=1)
    os.rename(held + ".hold", held)
    got = films.current_ratings(spark, src, out, glob="ratings-*.parquet",
                                files_per_trigger=1).toPandas()
    want = duck.execute(films.CURRENT_RATINGS_SQL).df()
    assert_frames_match(_sorted(got), _sorted(want))
