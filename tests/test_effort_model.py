import os

from maplens.plans.analytics import EFFORT_CLASSES, effort_model, holdout_accuracy
from maplens.plans.corpus import Corpora
from maplens.sources.documents import read_table


def test_effort_model_beats_majority_on_held_out_fifths(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    corpora = Corpora(spark, base)
    reviews = read_table(spark, base, "migration_reviews")
    margins = [a - b for a, b in (holdout_accuracy(corpora, reviews, seed=s) for s in (1, 2, 3, 4))]
    assert sum(margins) / len(margins) >= 0.10


def test_effort_predictions_cover_unlabelled_current_mappings(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    corpora = Corpora(spark, base)
    pred = effort_model(corpora, read_table(spark, base, "migration_reviews")).collect()
    assert pred and all(p.predicted_class in EFFORT_CLASSES and 0.0 <= p.confidence <= 1.0 for p in pred)
    keys = [(p.dialect, p.repository, p.folder, p.mapping_name) for p in pred]
    assert len(keys) == len(set(keys))
