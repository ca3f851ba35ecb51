-- Expression: the coordinates are in range and not both 0.
abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
