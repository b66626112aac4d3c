"""Column functions: text cleaning, urls, dates, number parsing and the page tree."""
