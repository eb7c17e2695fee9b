"""Models and jobs composed from the operators: the trip warehouse, the fraud mart, ad-hoc
questions, the product feed and the monthly loads."""
