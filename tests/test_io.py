"""Readers, writers and restartable jobs: CSV round trips, streams that resume
from their checkpoint, and models that score identically after a reload."""

from __future__ import annotations

import os
import tempfile

import pytest

from fraudscope.operators import balance, models
from fraudscope.operators.encoding import complete_features
from fraudscope.operators.features import engineer_features, usable_rows
from fraudscope.sources.tables import read_card_txns
from fraudscope.spec import NUMERIC


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fraudscope-io-")


def _land(df, folder, name):
    df.write.parquet(f"{folder}/{name}")


def test_saved_chain_scores_identically(spark, small_dir, scratch):
    feats = usable_rows(engineer_features(read_card_txns(spark, small_dir)), "label")
    rows = feats.filter(complete_features(feats, NUMERIC))
    train = balance.attach_weights(rows, balance.balanced_weights(rows), split_col=None)
    chain = models.fit_chain(train, models.cluster_preprocessing(), models.logistic_regression(max_iter=20))
    path = models.save_model(chain, f"{scratch}/lr")
    models.save_model(chain, path)  # saving again replaces the earlier copy
    before = models.score(chain, rows).select("trans_num", "_c0", "probability") if "_c0" in rows.columns \
        else models.score(chain, rows).select("trans_num", "probability")
    after = models.score(models.load_model(path), rows).select(*before.columns)
    assert before.exceptAll(after).count() == 0
