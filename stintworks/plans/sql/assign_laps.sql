-- uses: labelled_feed
SELECT * FROM labelled_feed
