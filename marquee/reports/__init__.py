"""Business reports on cinemas, movies, products, revenue and customers.

Ticket revenue always counts each sold ticket once, before discounts. Reports aggregate first, so
window functions process one row per day, movie or cinema rather than one row per sale.
"""
