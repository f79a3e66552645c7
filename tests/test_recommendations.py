"""Recommendations on made-up viewers with and without a taste of their own."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickpulse.plans import recommendations


@pytest.mark.parametrize("groups", [1, 4])
def test_held_out_views_are_found_at_least_as_often_as_by_popularity(spark, groups):
    chance, seen, held = random.Random(groups), defaultdict(set), defaultdict(set)
    weights = [1 / (i + 3) for i in range(60)]
    for user in range(400):
        for video in set(chance.choices(range(60), weights, k=25)):
            # Viewers of a group share their favourites.
            (held if chance.random() < 0.2 else seen)[f"u{user}"].add(f"v{video}g{user % groups}")
    rows = [(u, v, 1) for u, videos in seen.items() for v in videos]
    found = defaultdict(list)
    for r in recommendations.recommend(spark.createDataFrame(rows, "user_id string, video_id string, n long")).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r.video_id)
    assert found.keys() == seen.keys()
    assert all(len(set(v)) == len(v) == 10 and not set(v) & seen[u] for u, v in found.items())
    popular = [v for v, _ in Counter(v for _, v, _ in rows).most_common()]
    plain = sum(len(held[u] & set([v for v in popular if v not in seen[u]][:10])) for u in seen)
    hits = sum(len(held[u] & set(found[u])) for u in seen)
    assert hits > 1.5 * plain if groups > 1 else hits > 0.93 * plain


@pytest.mark.parametrize("taste", [0, 0.1])
def test_best_unseen_videos_are_exact_and_weak_videos_are_left_out(spark, monkeypatch, taste):
    monkeypatch.setattr(recommendations, "VIDEO_BLOCK", 16)
    monkeypatch.setattr(recommendations, "USER_BLOCK", 8)
    scored, checkpoint = [], recommendations.checkpoint_table

    def counted(df):
        out = checkpoint(df)
        if {"reach", "features"} <= set(out.columns):
            scored.append(out.count())
        return out

    monkeypatch.setattr(recommendations, "checkpoint_table", counted)
    chance = np.random.default_rng(3)
    users = np.hstack([chance.normal(size=(40, 3)), np.ones((40, 1))])
    videos = np.hstack([chance.normal(size=(150, 3)) * taste, np.log(1 + np.arange(150)[:, None] // 2)])
    # User 0 has seen all but three videos.
    seen = {(0, v) for v in range(147)} | {(int(u), int(v)) for u, v in zip(chance.integers(1, 40, 900), chance.integers(0, 150, 900), strict=True)}
    frames = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(m)], "id int, features array<double>") for m in (users, videos)]
    found = defaultdict(list)
    for r in recommendations.best_unseen(*frames, spark.createDataFrame(sorted(seen), "user_id_no int, video_id_no int"), 5).orderBy("user_id_no", "rank").collect():
        found[r.user_id_no].append(r.video_id_no)
    scores = users @ videos.T
    for u in range(40):
        assert found[u] == sorted((v for v in range(150) if (u, v) not in seen), key=lambda v: (-scores[u, v], v))[:5]
    # All users meet the first videos; later ones are scored for those alone who may like them.
    assert scored[0] == 40 and scored[-1] < 20
