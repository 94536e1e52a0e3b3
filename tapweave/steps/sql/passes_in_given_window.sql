-- The passes of March to November.
SELECT * FROM surface_passes WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-11-30'
