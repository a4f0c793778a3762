SELECT tld, replace(country, '\', '') AS country FROM tld_countries
