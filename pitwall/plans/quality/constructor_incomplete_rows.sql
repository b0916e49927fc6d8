-- uses: constructor_clean_table
SELECT * FROM constructor_clean_table
EXCEPT ALL
SELECT * FROM constructor_clean_table WHERE COLUMNS(*) IS NOT NULL
