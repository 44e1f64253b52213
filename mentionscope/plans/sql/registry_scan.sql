SELECT trim(package_name) AS name, maintainer FROM package_registry WHERE trim(package_name) <> ''
