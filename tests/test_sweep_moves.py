"""A parameter set meets only the bars at which its position may change."""

from barwise.plans import sweep


def test_sets_do_not_meet_every_bar(spark, sf0001, scratch):
    grid = sweep.grid_features(spark, sf0001, scratch)
    every = grid.bars.join(grid.sets, "_mode").count()
    assert 0 < grid.features.count() < every / 10
