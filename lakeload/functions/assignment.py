"""Pairing things one to one at the least total cost."""

import numpy as np


def least_cost_assignment(costs: list[list[int]]) -> tuple[list[int], bool]:
    """Each row's own column in a square table of whole costs, at the least total.

    Also returns whether this is the only assignment with that total. Rows enter one
    by one; each takes the cheapest chain of swaps that ends in a free column, which
    takes cubic time in all.
    """
    table = np.array(costs, dtype=float).reshape(len(costs), len(costs))
    n = len(table)
    holder = np.full(n, -1)  # the row in each column
    row_price, column_price = np.zeros(n), np.zeros(n)
    for row in range(n):
        length, before, done = np.full(n, np.inf), np.full(n, -1), np.zeros(n, bool)
        at, reached, column = row, 0.0, -1
        while at != -1:
            way = reached + table[at] - row_price[at] - column_price
            shorter = ~done & (way < length)
            length[shorter], before[shorter] = way[shorter], column
            column = int(np.where(done, np.inf, length).argmin())
            done[column], reached, at = True, length[column], holder[column]
        passed = done & (holder != -1)
        row_price[holder[passed]] += reached - length[passed]
        row_price[row] += reached
        column_price[done] -= reached - length[done]
        while column != -1:
            holder[column] = holder[before[column]] if before[column] != -1 else row
            column = before[column]
    places = np.argsort(holder)
    # Another assignment costs the same if rows can swap in a circle for nothing.
    free = (table - row_price[:, None] - column_price == 0)[:, places]
    np.fill_diagonal(free, False)
    circle = np.ones(n, bool)
    while (ends := circle & ~(free & circle).any(axis=1)).any():
        circle &= ~ends
    return places.tolist(), not circle.any()
