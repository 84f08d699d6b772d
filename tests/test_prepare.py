from locseq.operators.grid import quantile_edge_ranks


def test_edge_ranks_follow_integer_quantile_positions():
    # 1..7 with q = 3: positions 2 and 4 (0-based), so bins 0,0,0,1,1,2,2.
    assert quantile_edge_ranks(7, 3) == [2, 4]
    assert quantile_edge_ranks(5, 2) == [2]
    assert quantile_edge_ranks(0, 15) == []
