"""Tests that label propagation skips converged teams and still matches a full recomputation."""

import math
import random
from collections import Counter, defaultdict

from taskfolio.learning import teams
from tests.support import make_df


def _reference_label_propagation(edges, labels):
    while True:
        label_counts, scores = defaultdict(Counter), defaultdict(Counter)
        for employee, project in edges:
            label_counts[project][labels[employee]] += 1
        for employee, project in edges:
            project_size = label_counts[project].total()
            count, label = max(
                (count, label) for label, count in label_counts[project].items()
            )
            scores[employee][label] += (
                int(1e9 * math.log(project_size) / project_size) * count
            )
        new_labels = {
            employee_id: max(zip(score.values(), score))[1]
            for employee_id, score in scores.items()
        }
        if new_labels == labels:
            return labels
        labels = new_labels


def test_later_iterations_skip_edges_of_converged_teams(spark, monkeypatch):
    rng = random.Random(1)
    edges = {(f"E{rng.randrange(20)}", f"P{rng.randrange(15)}") for _ in range(50)}
    edges = sorted(edges | {(f"settled{n}", f"pair{n // 2}") for n in range(600)})
    edges_df = make_df(spark, "employee_id string, project_id string", edges)
    initial_labels = dict(
        edges_df.selectExpr("employee_id", "xxhash64(employee_id)").collect()
    )
    join_inputs = []
    original_skew_join = teams.skew_join

    def skew_join_spy(df, *args):
        join_inputs.append(df)
        return original_skew_join(df, *args)

    monkeypatch.setattr(teams, "skew_join", skew_join_spy)
    assert dict(
        teams.propagate_team_labels(edges_df).collect()
    ) == _reference_label_propagation(edges, initial_labels)
    assert join_inputs[-1].count() <= 50 and join_inputs[-2].count() <= 50
