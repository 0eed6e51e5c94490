-- Every cleaned post joined to every cleaned location row of its key.
SELECT p.*, g.country, g.coordinates, g."timestamp"
FROM clean_pin p JOIN clean_geo g ON p.ind = g.ind
