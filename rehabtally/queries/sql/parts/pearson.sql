-- Pearson's r of the columns x and y, over rows that have both or neither.
if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)
