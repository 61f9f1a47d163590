"""fundflow: referral and rewards analytics for a school-fundraising app, built on Spark DataFrames.

Raw deliveries (users, schools, products, purchases, referrals, app events and run metadata)
are read with declared schemas, reduced to current rows, built into dimensions and facts, and
analysed by composable ``DataFrame -> DataFrame`` operators.
"""

__all__ = ["schemas"]
