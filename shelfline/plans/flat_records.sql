-- Raw records with their dimensions spread over columns and their tags joined.
SELECT * EXCLUDE (dimensions), dimensions.width, dimensions.height, dimensions.depth
FROM {{flat_tags}}
