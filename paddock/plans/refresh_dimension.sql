-- The curated constructors table after refreshing from the latest snapshot.
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
