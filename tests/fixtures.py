"""Small inputs with hand-checked answers."""

# The ten (x, y) pairs of the classic IQ versus TV-hours example.
IQ_TV = [(106, 7), (86, 0), (100, 27), (101, 50), (99, 28), (103, 29), (97, 20), (113, 12), (112, 6), (110, 17)]
IQ_TV_11 = IQ_TV + [(10, 11)]
TIES = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 1), (4, 5)]
RISING = [(1, 10), (2, 20), (3, 30)]
FALLING = [(1, 30), (2, 20), (3, 10)]
CONSTANT_X = [(1, 1), (1, 2), (1, 3)]
IDENTICAL = [(2, 2), (2, 2), (2, 2)]

PAIR_FIXTURES = {
    "iq_tv": IQ_TV,
    "iq_tv_11": IQ_TV_11,
    "ties": TIES,
    "rising": RISING,
    "falling": FALLING,
    "constant_x": CONSTANT_X,
    "identical": IDENTICAL,
}

# name: (sum d^2, rho shortcut, rho tie-corrected, (C, D, Tx, Ty, Txy), tau_a, tau_b, tau_ordered)
PAIR_EXPECTED = {
    "iq_tv": (194, -29 / 165, -29 / 165, (20, 25, 0, 0, 0), -1 / 9, -1 / 9, -2 / 9),
    "iq_tv_11": (228, -2 / 55, -2 / 55, (27, 28, 0, 0, 0), -1 / 55, -1 / 55, -2 / 55),
    "ties": (19, 16 / 35, 0.397276079, (7, 3, 1, 3, 1), 4 / 15, 0.334496804, 0.0),
    "rising": (0, 1.0, 1.0, (3, 0, 0, 0, 0), 1.0, 1.0, 2.0),
    "falling": (8, -1.0, -1.0, (0, 3, 0, 0, 0), -1.0, -1.0, -2.0),
    "constant_x": (2, 0.5, None, (0, 0, 3, 0, 0), 0.0, None, -2.0),
    "identical": (0, 1.0, None, (0, 0, 0, 0, 3), 0.0, None, 0.0),
}

# Average ranks in row order.
RANKS = {
    "iq_tv": ([7, 1, 4, 5, 3, 6, 2, 10, 9, 8], [3, 1, 7, 10, 8, 9, 6, 4, 2, 5]),
    "ties": ([1.5, 1.5, 3.5, 3.5, 5, 6], [1.5, 4, 4, 4, 1.5, 6]),
}

# The 22 numbers of the number-file example: the iq_tv coordinates in row order, then 10, 11.
LIST_22 = [c for pair in IQ_TV for c in pair] + [10, 11]
