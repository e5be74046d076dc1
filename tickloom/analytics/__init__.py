"""Quote analytics for trading desks and feed operators, implemented as DataFrame functions.

Argument naming convention: `ticks` are typed but unvalidated, `quotes` are valid and have a mid
price, `accepted` quotes have also passed the staleness check, and `bars` are one-minute bars.
"""
