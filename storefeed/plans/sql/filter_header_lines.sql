-- Every listing line except exact copies of the 13-name header.
SELECT source_file, line_no, value
FROM listing_lines
WHERE value <> 'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver'
