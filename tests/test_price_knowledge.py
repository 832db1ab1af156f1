"""Late price changes correct the history, and what it said before can still be read. Prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from shopstar import schemas
from shopstar.plans import history
from shopstar.sources.lake import Lake


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for day in range(2, 12):
        for p in rng.sample("123456", 3):
            changed = dt.date(2024, 5, day) - dt.timedelta(days=rng.choice([1, 1, 1, 3, 6]))
            out.append((p, "Lamp", "Home", rng.choice(["5", "6", "7"]), "1", None, f"{changed} 0{rng.randrange(9)}:00:00", f"products_2024-05-{day:02d}.csv"))
    return out


def test_drops_in_any_order_and_again_give_one_history(spark, tmp_path):
    rows = _rows(4)
    files = spark.createDataFrame(rows, schemas.PRODUCT_FILES)
    whole = sorted(map(tuple, history.load_price_drops(Lake(spark, f"{tmp_path}/whole"), files).collect()), key=str)
    lake, names = Lake(spark, f"{tmp_path}/single"), sorted({r[-1] for r in rows})
    late = [*names[:3], *names[4:7], names[3], names[5], *names[7:]]
    for name in late:
        known = history.load_price_drops(lake, files.where(files.file_name == name))
    assert sorted(map(tuple, known.collect()), key=str) == whole
    for day in (2, 6, 11):
        then = files.where(files.file_name <= f"products_2024-05-{day:02d}.csv")
        expected = history.product_price_history(then).drop("is_current").collect()
        assert sorted(map(tuple, history.price_history_on(known, dt.date(2024, 5, day)).collect()), key=str) == sorted(map(tuple, expected), key=str)
