SELECT DISTINCT ON (dt, id) *
FROM {{typed_numbers}}
ORDER BY price DESC, stock DESC, rating DESC, weight DESC
