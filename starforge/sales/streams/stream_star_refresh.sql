-- uses: gold_build
SELECT * FROM gold_build
